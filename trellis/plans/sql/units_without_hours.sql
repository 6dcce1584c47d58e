-- Hours rows whose hours are NULL, with why.
SELECT th.id_objet, th.code_objet_maquette, th.id_formation,
       CASE WHEN EXISTS (SELECT 1 FROM formats_enseignement f WHERE f.id_objet_maquette = th.id_objet)
            THEN 'null_volumes' ELSE 'no_format' END AS reason
FROM ({{teaching_hours}}) th WHERE th.nb_heure IS NULL
