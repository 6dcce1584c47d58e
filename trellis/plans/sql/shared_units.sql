-- Current-period units whose placements resolve to two or more roots.
WITH r AS ({{resolve_path_roots}})
SELECT s.id, s.code, count(DISTINCT r.root_id) AS programmes, count(*) AS placements
FROM ({{scope_current_period}}) s JOIN r ON r.id_objet_maquette = s.id
WHERE s.code_type_objet_formation IN ('EC', 'ENS', 'UE')
GROUP BY s.id, s.code HAVING count(DISTINCT r.root_id) >= 2
