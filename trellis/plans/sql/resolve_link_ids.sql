-- Each distinct link of the accepted teaching rows, looked up in the loaded action and teaching targets.
WITH accepted AS (
  SELECT e.* FROM enseignement_csv e
  WHERE e.line_no NOT IN (SELECT line_no FROM ({{quarantine_enseignement_rows}}))
), links AS (
  SELECT DISTINCT coalesce(code_pia, '') || '-' || substr(coalesce(code_periode, ''), 1, 4) AS cod_ref_com_acn,
         coalesce(code_objet_maquette, '') || '-2024' AS cod_ref_com_ens
  FROM accepted
), acn AS (
  SELECT cod_ref_com_acn, count(*) AS n, min(id) AS i FROM ({{load_action}}) GROUP BY 1
), ens AS (
  SELECT cod_ref_com_ens, count(*) AS n, min(cod_ens) AS i FROM ({{load_enseignement}}) GROUP BY 1
)
SELECT links.cod_ref_com_acn, links.cod_ref_com_ens,
       CASE WHEN acn.n = 1 THEN acn.i END AS cod_acn,
       CASE WHEN ens.n = 1 THEN ens.i END AS cod_ens,
       coalesce(acn.n, 0) AS n_acn, coalesce(ens.n, 0) AS n_ens,
       CASE WHEN coalesce(acn.n, 0) = 0 THEN 'unresolved_action'
            WHEN acn.n > 1 THEN 'ambiguous_action'
            WHEN coalesce(ens.n, 0) = 0 THEN 'unresolved_teaching'
            WHEN ens.n > 1 THEN 'ambiguous_teaching'
            ELSE 'ok' END AS status
FROM links
LEFT JOIN acn ON acn.cod_ref_com_acn = links.cod_ref_com_acn
LEFT JOIN ens ON ens.cod_ref_com_ens = links.cod_ref_com_ens
