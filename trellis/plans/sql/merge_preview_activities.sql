-- Per staged activity key: insert, update (some matched row differs) or unchanged.
WITH s AS ({{stage_activities}})
SELECT s.cod_ref_com_acv,
       CASE WHEN count(t.id) = 0 THEN 'insert'
            WHEN bool_or(t.lib_acv IS DISTINCT FROM s.lib_acv OR t.lic_acv IS DISTINCT FROM s.lic_acv
                 OR t.cod_log_src IS DISTINCT FROM 9999 OR t.cod_per_cre_acv IS DISTINCT FROM 1
                 OR t.tem_en_sve_acv IS DISTINCT FROM 1 OR t.cod_rol_cre_acv IS DISTINCT FROM 10
                 OR t.tem_stat_acv IS DISTINCT FROM 1 OR t.cod_typ_acv IS DISTINCT FROM 1) THEN 'update'
            ELSE 'unchanged' END AS action
FROM s LEFT JOIN cible_activite t ON t.cod_ref_com_acv = s.cod_ref_com_acv
GROUP BY s.cod_ref_com_acv
