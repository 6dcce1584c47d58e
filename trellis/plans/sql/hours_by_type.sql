-- Hours per current-period teaching unit, root programme and hour type, placement multiplier kept.
WITH th AS ({{teaching_hours}}),
pairs AS (
  SELECT id_objet_maquette AS u, chemin[1] AS f, count(*) AS n
  FROM contexte WHERE len(chemin) > 0 GROUP BY 1, 2
), types AS (
  SELECT id_objet_maquette AS u, code_type_heure, count(*) AS formats, sum(volume_horaire) AS s
  FROM formats_enseignement GROUP BY 1, 2
)
SELECT th.id_objet, th.code_objet_maquette, th.id_formation, th.code_formation, th.code_periode,
       types.code_type_heure, types.formats, CAST((pairs.n * types.s) // 3600 AS BIGINT) AS nb_heure
FROM th
JOIN pairs ON pairs.u = th.id_objet AND pairs.f = th.id_formation
JOIN types ON types.u = th.id_objet
