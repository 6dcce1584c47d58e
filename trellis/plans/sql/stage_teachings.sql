-- One teaching source row per key (fixed suffix -2024); the largest line number wins.
WITH accepted AS (
  SELECT *, code_objet_maquette || '-2024' AS ens
  FROM enseignement_csv
  WHERE code_objet_maquette IS NOT NULL AND libelle_court IS NOT NULL AND libelle_long IS NOT NULL
    AND code_periode IS NOT NULL AND code_pia IS NOT NULL AND debut_periode IS NOT NULL
    AND fin_periode IS NOT NULL
    AND coalesce(regexp_full_match(debut_periode, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
        AND try_strptime(debut_periode, '%Y-%m-%d') IS NOT NULL, false)
    AND coalesce(regexp_full_match(fin_periode, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
        AND try_strptime(fin_periode, '%Y-%m-%d') IS NOT NULL, false)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ens ORDER BY line_no DESC) AS rn,
         min(line_no) OVER (PARTITION BY ens) AS first_line_no
  FROM accepted
)
SELECT ens AS cod_ref_com_ens, nullif(libelle_court, '') AS lic_ens, nullif(libelle_long, '') AS lib_ens,
       CAST(try_strptime(debut_periode, '%Y-%m-%d') AS DATE) AS dat_deb_ens,
       CAST(try_strptime(fin_periode, '%Y-%m-%d') AS DATE) AS dat_fin_ens,
       line_no, first_line_no
FROM ranked WHERE rn = 1
