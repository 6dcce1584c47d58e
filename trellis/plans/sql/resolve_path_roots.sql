-- Placements whose path starts with a known object, with that root and the path depth.
SELECT c.id, c.id_objet_maquette, c.chemin[1] AS root_id, r.code AS root_code,
       r.code_type_objet_formation AS root_type, CAST(len(c.chemin) AS INTEGER) AS depth
FROM contexte c JOIN objet_maquette r ON r.id = c.chemin[1]
WHERE len(c.chemin) > 0
