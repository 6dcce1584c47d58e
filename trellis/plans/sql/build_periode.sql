-- Active periods with their validity at 2025-10-01 12:00:00 UTC and the current mark.
WITH p AS (
  SELECT id, code,
         (TIMESTAMP '2025-10-01 12:00:00' >= CAST(date_debut_validite AS TIMESTAMP)
          AND TIMESTAMP '2025-10-01 12:00:00' <= CAST(date_fin_validite AS TIMESTAMP)) AS tem_dates
  FROM espace
  WHERE temoin_active IS TRUE AND type_espace = 'P'
)
SELECT id, code, tem_dates,
       coalesce(code = (SELECT min(code) FROM p WHERE tem_dates), false) AS courante
FROM p
