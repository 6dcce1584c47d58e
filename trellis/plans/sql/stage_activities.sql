-- One activity source row per key (empty prefix); the smallest line number wins.
WITH accepted AS (
  SELECT * FROM pia_csv
  WHERE code IS NOT NULL AND libelle_long IS NOT NULL AND libelle_court IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY line_no) AS rn FROM accepted
)
SELECT code AS cod_ref_com_acv, nullif(libelle_long, '') AS lib_acv,
       nullif(libelle_court, '') AS lic_acv, line_no
FROM ranked WHERE rn = 1
