-- The bridge after the load: matching id pairs take the resolved keys, new resolved pairs are appended.
WITH ok AS (SELECT * FROM ({{resolve_link_ids}}) WHERE status = 'ok')
SELECT t.cod_acn, t.cod_ens,
       CASE WHEN ok.cod_acn IS NULL THEN t.cod_ref_com_acn ELSE ok.cod_ref_com_acn END AS cod_ref_com_acn,
       CASE WHEN ok.cod_acn IS NULL THEN t.cod_ref_com_ens ELSE ok.cod_ref_com_ens END AS cod_ref_com_ens
FROM cible_action_enseignement t
LEFT JOIN ok ON ok.cod_acn = t.cod_acn AND ok.cod_ens = t.cod_ens
UNION ALL
SELECT ok.cod_acn, ok.cod_ens, ok.cod_ref_com_acn, ok.cod_ref_com_ens
FROM ok
WHERE NOT EXISTS (
  SELECT 1 FROM cible_action_enseignement t WHERE t.cod_acn = ok.cod_acn AND t.cod_ens = ok.cod_ens
)
