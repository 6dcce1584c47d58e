-- The bridge with each end found by id, else by its only key; pairs found once, other rows as they are.
WITH found AS (
  SELECT l.*, coalesce(a.id, ak.id) AS acn_id, CASE WHEN a.id IS NOT NULL THEN a.k ELSE ak.k END AS acn_key,
         coalesce(e.id, ek.id) AS ens_id, CASE WHEN e.id IS NOT NULL THEN e.k ELSE ek.k END AS ens_key
  FROM cible_action_enseignement l
  LEFT JOIN (SELECT id, min(cod_ref_com_acn) AS k FROM cible_action GROUP BY 1) a ON a.id = l.cod_acn
  LEFT JOIN (SELECT cod_ref_com_acn AS k, min(id) AS id FROM cible_action GROUP BY 1 HAVING count(*) = 1) ak
    ON ak.k = l.cod_ref_com_acn
  LEFT JOIN (SELECT cod_ens AS id, min(cod_ref_com_ens) AS k FROM cible_enseignement GROUP BY 1) e ON e.id = l.cod_ens
  LEFT JOIN (SELECT cod_ref_com_ens AS k, min(cod_ens) AS id FROM cible_enseignement GROUP BY 1 HAVING count(*) = 1) ek
    ON ek.k = l.cod_ref_com_ens
)
SELECT DISTINCT acn_id, ens_id, acn_key, ens_key FROM found WHERE acn_id IS NOT NULL AND ens_id IS NOT NULL
UNION ALL
SELECT cod_acn, cod_ens, cod_ref_com_acn, cod_ref_com_ens FROM found WHERE acn_id IS NULL OR ens_id IS NULL
