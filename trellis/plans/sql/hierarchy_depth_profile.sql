-- Placements beneath each current-period programme, per path depth.
WITH r AS ({{resolve_path_roots}})
SELECT s.id AS id_formation, s.code AS code_formation, r.depth, count(*) AS placements
FROM ({{scope_current_period}}) s JOIN r ON r.root_id = s.id
WHERE s.code_type_objet_formation = 'FORMATION'
GROUP BY s.id, s.code, r.depth
