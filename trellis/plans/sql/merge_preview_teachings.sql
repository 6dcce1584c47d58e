-- Per staged teaching key: insert, update (some matched row differs) or unchanged.
WITH s AS ({{stage_teachings}})
SELECT s.cod_ref_com_ens,
       CASE WHEN count(t.cod_ens) = 0 THEN 'insert'
            WHEN bool_or(t.lic_ens IS DISTINCT FROM s.lic_ens OR t.lib_ens IS DISTINCT FROM s.lib_ens
                 OR t.cod_log_src IS DISTINCT FROM 9999 OR t.cod_per_cre_ens IS DISTINCT FROM 1
                 OR t.cod_rol_cre_ens IS DISTINCT FROM 10 OR t.cod_typ_ens IS DISTINCT FROM 8
                 OR t.dat_deb_ens IS DISTINCT FROM s.dat_deb_ens OR t.dat_fin_ens IS DISTINCT FROM s.dat_fin_ens
                 OR t.tem_ens_conventionnable IS DISTINCT FROM 1 OR t.tem_ens_facturable IS DISTINCT FROM 1
                 OR t.tem_uti_grp IS DISTINCT FROM 1 OR t.typ_ema_ens IS DISTINCT FROM 'D'
                 OR t.tem_ema_ens IS DISTINCT FROM 1) THEN 'update'
            ELSE 'unchanged' END AS action
FROM s LEFT JOIN cible_enseignement t ON t.cod_ref_com_ens = s.cod_ref_com_ens
GROUP BY s.cod_ref_com_ens
