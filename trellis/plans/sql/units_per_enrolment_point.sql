-- Distinct units and hours of each enrolment point and programme; a unit's hours count once per programme.
WITH e AS ({{build_enseignement}})
SELECT u.code_pia, u.code_formation, u.units, CAST(h.total_hours AS BIGINT) AS total_hours
FROM (SELECT code_pia, code_formation, count(DISTINCT code_objet_maquette) AS units FROM e GROUP BY 1, 2) u
JOIN (
  SELECT code_pia, code_formation, sum(nb_heure) AS total_hours
  FROM (SELECT DISTINCT code_pia, code_formation, id_objet, id_formation, nb_heure FROM e) GROUP BY 1, 2
) h ON h.code_pia = u.code_pia AND h.code_formation = u.code_formation
