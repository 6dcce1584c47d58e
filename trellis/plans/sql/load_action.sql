-- The action target after the load: rows matching both keys take the staged values, new pairs get ids above the largest.
WITH s AS ({{stage_actions}}),
top AS (SELECT coalesce(max(id), 0) AS m FROM cible_action)
SELECT t.id, t.cod_ref_com_acn, t.cod_ref_com_acv,
       CASE WHEN s.cod_ref_com_acn IS NULL THEN t.lib_acn ELSE s.lib_acn END AS lib_acn,
       CASE WHEN s.cod_ref_com_acn IS NULL THEN t.lic_acn ELSE s.lic_acn END AS lic_acn,
       CASE WHEN s.cod_ref_com_acn IS NULL THEN t.cod_log_src ELSE 9999 END AS cod_log_src,
       CASE WHEN s.cod_ref_com_acn IS NULL THEN t.cod_rol_cre_acn ELSE 10 END AS cod_rol_cre_acn,
       CASE WHEN s.cod_ref_com_acn IS NULL THEN t.cod_per_cre_acn ELSE 1 END AS cod_per_cre_acn,
       CASE WHEN s.cod_ref_com_acn IS NULL THEN t.cod_anu_acn ELSE s.cod_anu_acn END AS cod_anu_acn,
       CASE WHEN s.cod_ref_com_acn IS NULL THEN t.dat_deb_val_acn ELSE s.dat_deb_val_acn END AS dat_deb_val_acn,
       CASE WHEN s.cod_ref_com_acn IS NULL THEN t.dat_fin_val_acn ELSE s.dat_fin_val_acn END AS dat_fin_val_acn,
       CASE WHEN s.cod_ref_com_acn IS NULL THEN t.tem_en_sve_acn ELSE 1 END AS tem_en_sve_acn,
       CASE WHEN s.cod_ref_com_acn IS NULL THEN t.tem_stat_acn ELSE 1 END AS tem_stat_acn,
       CASE WHEN s.cod_ref_com_acn IS NULL THEN t.tem_ema_acn ELSE 1 END AS tem_ema_acn,
       t.dat_cre_acn
FROM cible_action t
LEFT JOIN s ON s.cod_ref_com_acn = t.cod_ref_com_acn AND s.cod_ref_com_acv = t.cod_ref_com_acv
UNION ALL
SELECT top.m + row_number() OVER (ORDER BY s.first_line_no), s.cod_ref_com_acn, s.cod_ref_com_acv,
       s.lib_acn, s.lic_acn, 9999, 10, 1, s.cod_anu_acn, s.dat_deb_val_acn, s.dat_fin_val_acn,
       1, 1, 1, TIMESTAMP '2025-10-01 12:00:00'
FROM s, top
WHERE NOT EXISTS (
  SELECT 1 FROM cible_action t
  WHERE t.cod_ref_com_acn = s.cod_ref_com_acn AND t.cod_ref_com_acv = s.cod_ref_com_acv
)
