-- Rows of the four keyed targets that a whole load leaves unmatched.
WITH sa AS ({{stage_activities}}),
sn AS ({{stage_actions}}),
se AS ({{stage_teachings}}),
ok AS (SELECT cod_acn, cod_ens FROM ({{resolve_link_ids}}) WHERE status = 'ok')
SELECT 'cible_activite' AS table_name, t.cod_ref_com_acv AS business_key, t.id AS row_id,
       t.dat_cre_acv AS created, 'not_in_extract' AS reason
FROM cible_activite t
WHERE NOT EXISTS (SELECT 1 FROM sa WHERE sa.cod_ref_com_acv = t.cod_ref_com_acv)
UNION ALL
SELECT 'cible_action', t.cod_ref_com_acn || '|' || t.cod_ref_com_acv, t.id, t.dat_cre_acn, 'not_in_extract'
FROM cible_action t
WHERE NOT EXISTS (SELECT 1 FROM sn WHERE sn.cod_ref_com_acn = t.cod_ref_com_acn
                  AND sn.cod_ref_com_acv = t.cod_ref_com_acv)
UNION ALL
SELECT 'cible_enseignement', t.cod_ref_com_ens, t.cod_ens, t.dat_cre_ens, 'not_in_extract'
FROM cible_enseignement t
WHERE NOT EXISTS (SELECT 1 FROM se WHERE se.cod_ref_com_ens = t.cod_ref_com_ens)
UNION ALL
SELECT 'cible_action_enseignement', t.cod_ref_com_acn || '|' || t.cod_ref_com_ens, t.cod_acn, NULL,
       CASE WHEN t.cod_acn IS NULL OR t.cod_ens IS NULL THEN 'null_id' ELSE 'not_in_extract' END
FROM cible_action_enseignement t
WHERE NOT EXISTS (SELECT 1 FROM ok WHERE ok.cod_acn = t.cod_acn AND ok.cod_ens = t.cod_ens)
