-- Curriculum objects of the current period with the period code and dates.
WITH p AS (
  SELECT id, code, date_debut_validite, date_fin_validite,
         (TIMESTAMP '2025-10-01 12:00:00' >= CAST(date_debut_validite AS TIMESTAMP)
          AND TIMESTAMP '2025-10-01 12:00:00' <= CAST(date_fin_validite AS TIMESTAMP)) AS tem_dates
  FROM espace
  WHERE temoin_active IS TRUE AND type_espace = 'P'
), cur AS (
  SELECT * FROM p WHERE code = (SELECT min(code) FROM p WHERE tem_dates)
)
SELECT om.id, om.code, om.code_type_objet_formation, om.libelle_court, om.libelle_long,
       cur.code AS code_periode, cur.date_debut_validite AS debut_periode,
       cur.date_fin_validite AS fin_periode
FROM objet_maquette om JOIN cur ON om.id_espace = cur.id
