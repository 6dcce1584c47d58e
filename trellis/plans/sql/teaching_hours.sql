-- Hours per current-period teaching unit and root programme, placement multiplier kept.
WITH p AS (
  SELECT id, code, date_debut_validite, date_fin_validite,
         (TIMESTAMP '2025-10-01 12:00:00' >= CAST(date_debut_validite AS TIMESTAMP)
          AND TIMESTAMP '2025-10-01 12:00:00' <= CAST(date_fin_validite AS TIMESTAMP)) AS tem_dates
  FROM espace
  WHERE temoin_active IS TRUE AND type_espace = 'P'
), cur AS (
  SELECT * FROM p WHERE code = (SELECT min(code) FROM p WHERE tem_dates)
), units AS (
  SELECT om.*, cur.code AS code_periode, cur.date_debut_validite AS debut_periode,
         cur.date_fin_validite AS fin_periode
  FROM objet_maquette om JOIN cur ON om.id_espace = cur.id
  WHERE om.code_type_objet_formation IN ('EC', 'ENS', 'UE')
), pairs AS (
  SELECT id_objet_maquette AS u, chemin[1] AS f, count(*) AS n
  FROM contexte WHERE len(chemin) > 0 GROUP BY 1, 2
), secs AS (
  SELECT id_objet_maquette AS u, sum(volume_horaire) AS s FROM formats_enseignement GROUP BY 1
)
SELECT units.id AS id_objet, units.code AS code_objet_maquette, form.id AS id_formation,
       form.code AS code_formation, form.libelle_court AS libelle_formation,
       units.code_type_objet_formation, units.libelle_court, units.libelle_long,
       units.code_periode, units.debut_periode, units.fin_periode,
       CAST((pairs.n * secs.s) // 3600 AS BIGINT) AS nb_heure
FROM units
JOIN pairs ON pairs.u = units.id
JOIN objet_maquette form ON form.id = pairs.f
LEFT JOIN secs ON secs.u = units.id
