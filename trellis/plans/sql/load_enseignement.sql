-- The teaching target after the load: matched keys take the staged values, ids, creation times and the sent flag stay.
WITH s AS ({{stage_teachings}}),
top AS (SELECT coalesce(max(cod_ens), 0) AS m FROM cible_enseignement)
SELECT t.cod_ens, t.cod_ref_com_ens,
       CASE WHEN s.cod_ref_com_ens IS NULL THEN t.lic_ens ELSE s.lic_ens END AS lic_ens,
       CASE WHEN s.cod_ref_com_ens IS NULL THEN t.lib_ens ELSE s.lib_ens END AS lib_ens,
       CASE WHEN s.cod_ref_com_ens IS NULL THEN t.cod_log_src ELSE 9999 END AS cod_log_src,
       CASE WHEN s.cod_ref_com_ens IS NULL THEN t.cod_per_cre_ens ELSE 1 END AS cod_per_cre_ens,
       CASE WHEN s.cod_ref_com_ens IS NULL THEN t.cod_rol_cre_ens ELSE 10 END AS cod_rol_cre_ens,
       CASE WHEN s.cod_ref_com_ens IS NULL THEN t.cod_typ_ens ELSE 8 END AS cod_typ_ens,
       CASE WHEN s.cod_ref_com_ens IS NULL THEN t.dat_deb_ens ELSE s.dat_deb_ens END AS dat_deb_ens,
       CASE WHEN s.cod_ref_com_ens IS NULL THEN t.dat_fin_ens ELSE s.dat_fin_ens END AS dat_fin_ens,
       CASE WHEN s.cod_ref_com_ens IS NULL THEN t.tem_ens_conventionnable ELSE 1 END AS tem_ens_conventionnable,
       CASE WHEN s.cod_ref_com_ens IS NULL THEN t.tem_ens_facturable ELSE 1 END AS tem_ens_facturable,
       CASE WHEN s.cod_ref_com_ens IS NULL THEN t.tem_uti_grp ELSE 1 END AS tem_uti_grp,
       CASE WHEN s.cod_ref_com_ens IS NULL THEN t.typ_ema_ens ELSE 'D' END AS typ_ema_ens,
       CASE WHEN s.cod_ref_com_ens IS NULL THEN t.tem_ema_ens ELSE 1 END AS tem_ema_ens,
       t.tem_en_sve_ens, t.dat_cre_ens
FROM cible_enseignement t LEFT JOIN s ON s.cod_ref_com_ens = t.cod_ref_com_ens
UNION ALL
SELECT top.m + row_number() OVER (ORDER BY s.first_line_no), s.cod_ref_com_ens, s.lic_ens, s.lib_ens,
       9999, 1, 10, 8, s.dat_deb_ens, s.dat_fin_ens, 1, 1, 1, 'D', 1, 1, TIMESTAMP '2025-10-01 12:00:00'
FROM s, top
WHERE NOT EXISTS (SELECT 1 FROM cible_enseignement t WHERE t.cod_ref_com_ens = s.cod_ref_com_ens)
