-- One action source row per (action key, activity key); the largest line number wins.
WITH accepted AS (
  SELECT *, code || '-' || substr(coalesce(code_periode, ''), 1, 4) AS acn
  FROM pia_csv
  WHERE code IS NOT NULL AND libelle_long IS NOT NULL AND code_periode IS NOT NULL
    AND debut_periode IS NOT NULL AND fin_periode IS NOT NULL
    AND (debut_periode = '' OR coalesce(regexp_full_match(debut_periode, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         AND try_strptime(debut_periode, '%Y-%m-%d') IS NOT NULL, false))
    AND (fin_periode = '' OR coalesce(regexp_full_match(fin_periode, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         AND try_strptime(fin_periode, '%Y-%m-%d') IS NOT NULL, false))
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY acn, code ORDER BY line_no DESC) AS rn,
         min(line_no) OVER (PARTITION BY acn, code) AS first_line_no
  FROM accepted
)
SELECT acn AS cod_ref_com_acn, code AS cod_ref_com_acv, nullif(libelle_long, '') AS lib_acn,
       nullif(libelle_long, '') AS lic_acn, substr(code_periode, 1, 4) AS cod_anu_acn,
       CAST(try_strptime(nullif(debut_periode, ''), '%Y-%m-%d') AS DATE) AS dat_deb_val_acn,
       CAST(try_strptime(nullif(fin_periode, ''), '%Y-%m-%d') AS DATE) AS dat_fin_val_acn,
       line_no, first_line_no
FROM ranked WHERE rn = 1
