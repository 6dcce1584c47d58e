-- The activity target after the load: matched keys take the staged values, new keys get ids above the largest.
WITH s AS ({{stage_activities}}),
top AS (SELECT coalesce(max(id), 0) AS m FROM cible_activite)
SELECT t.id, t.cod_ref_com_acv,
       CASE WHEN s.cod_ref_com_acv IS NULL THEN t.lib_acv ELSE s.lib_acv END AS lib_acv,
       CASE WHEN s.cod_ref_com_acv IS NULL THEN t.lic_acv ELSE s.lic_acv END AS lic_acv,
       CASE WHEN s.cod_ref_com_acv IS NULL THEN t.cod_log_src ELSE 9999 END AS cod_log_src,
       CASE WHEN s.cod_ref_com_acv IS NULL THEN t.cod_per_cre_acv ELSE 1 END AS cod_per_cre_acv,
       CASE WHEN s.cod_ref_com_acv IS NULL THEN t.tem_en_sve_acv ELSE 1 END AS tem_en_sve_acv,
       CASE WHEN s.cod_ref_com_acv IS NULL THEN t.cod_rol_cre_acv ELSE 10 END AS cod_rol_cre_acv,
       CASE WHEN s.cod_ref_com_acv IS NULL THEN t.tem_stat_acv ELSE 1 END AS tem_stat_acv,
       CASE WHEN s.cod_ref_com_acv IS NULL THEN t.cod_typ_acv ELSE 1 END AS cod_typ_acv,
       t.dat_cre_acv, t.cod_uti_mod
FROM cible_activite t LEFT JOIN s ON s.cod_ref_com_acv = t.cod_ref_com_acv
UNION ALL
SELECT top.m + row_number() OVER (ORDER BY s.line_no), s.cod_ref_com_acv, s.lib_acv, s.lic_acv,
       9999, 1, 1, 10, 1, 1, TIMESTAMP '2025-10-01 12:00:00', NULL
FROM s, top
WHERE NOT EXISTS (SELECT 1 FROM cible_activite t WHERE t.cod_ref_com_acv = s.cod_ref_com_acv)
