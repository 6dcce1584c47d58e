-- Per current-period programme code: enrolment points, units, hours and teaching rows of its extracts.
WITH p AS (
  SELECT id, code, date_debut_validite, date_fin_validite,
         (TIMESTAMP '2025-10-01 12:00:00' >= CAST(date_debut_validite AS TIMESTAMP)
          AND TIMESTAMP '2025-10-01 12:00:00' <= CAST(date_fin_validite AS TIMESTAMP)) AS tem_dates
  FROM espace
  WHERE temoin_active IS TRUE AND type_espace = 'P'
), cur AS (
  SELECT * FROM p WHERE code = (SELECT min(code) FROM p WHERE tem_dates)
), programmes AS (
  SELECT DISTINCT om.code AS code_formation
  FROM objet_maquette om JOIN cur ON om.id_espace = cur.id
  WHERE om.code_type_objet_formation = 'FORMATION'
), points AS (
  SELECT code_formation, count(DISTINCT code) AS n FROM ({{build_pia}}) GROUP BY 1
), units AS (
  SELECT code_formation, count(DISTINCT code_objet_maquette) AS n, sum(nb_heure) AS h
  FROM ({{teaching_hours}}) GROUP BY 1
), teach AS (
  SELECT code_formation, count(*) AS n FROM ({{build_enseignement}}) GROUP BY 1
)
SELECT programmes.code_formation, coalesce(points.n, 0) AS enrolment_points, coalesce(units.n, 0) AS units,
       CAST(units.h AS BIGINT) AS total_hours, coalesce(teach.n, 0) AS teaching_rows
FROM programmes
LEFT JOIN points ON points.code_formation = programmes.code_formation
LEFT JOIN units ON units.code_formation = programmes.code_formation
LEFT JOIN teach ON teach.code_formation = programmes.code_formation
