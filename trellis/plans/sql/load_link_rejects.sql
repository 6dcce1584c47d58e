-- Links the load refuses, with the accepted teaching rows that carry them.
WITH accepted AS (
  SELECT e.* FROM enseignement_csv e
  WHERE e.line_no NOT IN (SELECT line_no FROM ({{quarantine_enseignement_rows}}))
), carried AS (
  SELECT coalesce(code_pia, '') || '-' || substr(coalesce(code_periode, ''), 1, 4) AS cod_ref_com_acn,
         coalesce(code_objet_maquette, '') || '-2024' AS cod_ref_com_ens,
         count(*) AS teaching_rows, min(line_no) AS first_line_no, max(line_no) AS last_line_no
  FROM accepted GROUP BY 1, 2
)
SELECT l.cod_ref_com_acn, l.cod_ref_com_ens, l.status, l.n_acn, l.n_ens,
       coalesce(c.teaching_rows, 0) AS teaching_rows, c.first_line_no, c.last_line_no
FROM ({{resolve_link_ids}}) l
LEFT JOIN carried c ON c.cod_ref_com_acn = l.cod_ref_com_acn AND c.cod_ref_com_ens = l.cod_ref_com_ens
WHERE l.status <> 'ok'
