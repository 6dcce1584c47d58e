-- Per staged action key pair: insert, update (some matched row differs) or unchanged.
WITH s AS ({{stage_actions}})
SELECT s.cod_ref_com_acn, s.cod_ref_com_acv,
       CASE WHEN count(t.id) = 0 THEN 'insert'
            WHEN bool_or(t.lib_acn IS DISTINCT FROM s.lib_acn OR t.lic_acn IS DISTINCT FROM s.lic_acn
                 OR t.cod_log_src IS DISTINCT FROM 9999 OR t.cod_rol_cre_acn IS DISTINCT FROM 10
                 OR t.cod_per_cre_acn IS DISTINCT FROM 1 OR t.cod_anu_acn IS DISTINCT FROM s.cod_anu_acn
                 OR t.dat_deb_val_acn IS DISTINCT FROM s.dat_deb_val_acn
                 OR t.dat_fin_val_acn IS DISTINCT FROM s.dat_fin_val_acn
                 OR t.tem_en_sve_acn IS DISTINCT FROM 1 OR t.tem_stat_acn IS DISTINCT FROM 1
                 OR t.tem_ema_acn IS DISTINCT FROM 1) THEN 'update'
            ELSE 'unchanged' END AS action
FROM s LEFT JOIN cible_action t
  ON t.cod_ref_com_acn = s.cod_ref_com_acn AND t.cod_ref_com_acv = s.cod_ref_com_acv
GROUP BY s.cod_ref_com_acn, s.cod_ref_com_acv
