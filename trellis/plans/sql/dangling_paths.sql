-- Placements the extracts drop because their path has no resolvable root.
SELECT id, id_objet_maquette,
       CASE WHEN chemin IS NULL THEN 'null' WHEN len(chemin) = 0 THEN 'empty' ELSE 'unknown_root' END AS reason
FROM contexte c
WHERE chemin IS NULL OR len(chemin) = 0
   OR NOT EXISTS (SELECT 1 FROM objet_maquette o WHERE o.id = c.chemin[1])
