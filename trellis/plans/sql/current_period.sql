-- Period rows marked current at 2025-10-01 12:00:00 UTC, with their dates.
WITH p AS (
  SELECT id, code, date_debut_validite, date_fin_validite,
         (TIMESTAMP '2025-10-01 12:00:00' >= CAST(date_debut_validite AS TIMESTAMP)
          AND TIMESTAMP '2025-10-01 12:00:00' <= CAST(date_fin_validite AS TIMESTAMP)) AS tem_dates
  FROM espace
  WHERE temoin_active IS TRUE AND type_espace = 'P'
)
SELECT id, code, date_debut_validite, date_fin_validite
FROM p
WHERE code = (SELECT min(code) FROM p WHERE tem_dates)
