-- One count of offending source rows per reference check.
SELECT 'objet_maquette' AS table_name, 'object_unknown_period' AS check_name,
       count(*) FILTER (WHERE om.id_espace IS NULL OR om.id_espace NOT IN (SELECT id FROM espace)) AS bad_rows
FROM objet_maquette om
UNION ALL
SELECT 'objet_maquette', 'object_code_over_30', count(*) FILTER (WHERE length(code) > 30) FROM objet_maquette
UNION ALL
SELECT 'contexte', 'placement_unknown_object',
       count(*) FILTER (WHERE id_objet_maquette NOT IN (SELECT id FROM objet_maquette)) FROM contexte
UNION ALL
SELECT 'contexte', 'path_null', count(*) FILTER (WHERE chemin IS NULL) FROM contexte
UNION ALL
SELECT 'contexte', 'path_empty', count(*) FILTER (WHERE len(chemin) = 0) FROM contexte
UNION ALL
SELECT 'contexte', 'path_unknown_root',
       count(*) FILTER (WHERE len(chemin) > 0
                        AND (chemin[1] IS NULL OR chemin[1] NOT IN (SELECT id FROM objet_maquette)))
FROM contexte
UNION ALL
SELECT 'contexte', 'path_not_ending_in_object',
       count(*) FILTER (WHERE len(chemin) > 0 AND chemin[len(chemin)] IS DISTINCT FROM id_objet_maquette)
FROM contexte
UNION ALL
SELECT 'formats_enseignement', 'format_unknown_object',
       count(*) FILTER (WHERE id_objet_maquette NOT IN (SELECT id FROM objet_maquette)) FROM formats_enseignement
UNION ALL
SELECT 'formats_enseignement', 'format_null_volume', count(*) FILTER (WHERE volume_horaire IS NULL)
FROM formats_enseignement
