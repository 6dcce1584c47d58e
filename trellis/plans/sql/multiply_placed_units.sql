-- Hours rows of units placed two or more times under their programme, with the hours counted once.
WITH th AS ({{teaching_hours}}),
pairs AS (
  SELECT id_objet_maquette AS u, chemin[1] AS f, count(*) AS n
  FROM contexte WHERE len(chemin) > 0 GROUP BY 1, 2
), secs AS (
  SELECT id_objet_maquette AS u, sum(volume_horaire) AS s FROM formats_enseignement GROUP BY 1
)
SELECT th.id_objet, th.id_formation, th.code_objet_maquette, pairs.n AS placements, th.nb_heure,
       CAST(secs.s // 3600 AS BIGINT) AS nb_heure_once
FROM th
JOIN pairs ON pairs.u = th.id_objet AND pairs.f = th.id_formation
LEFT JOIN secs ON secs.u = th.id_objet
WHERE pairs.n >= 2
