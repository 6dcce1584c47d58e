-- Current-period objects with no placement at all.
SELECT s.id, s.code, s.code_type_objet_formation
FROM ({{scope_current_period}}) s
WHERE NOT EXISTS (SELECT 1 FROM contexte c WHERE c.id_objet_maquette = s.id)
