-- Walk results credited under a programme only through other programmes' paths.
WITH th AS ({{teaching_hours}}),
elems AS (
  SELECT id_objet_maquette AS u, chemin[1] AS g, unnest(chemin) AS e FROM contexte WHERE chemin IS NOT NULL
), ranked AS (
  SELECT id_objet_maquette AS e, chemin[1] AS f, temoin_inscription_administrative AS ia,
         row_number() OVER (
           PARTITION BY id_objet_maquette, chemin[1]
           ORDER BY chemin, CASE WHEN temoin_inscription_administrative THEN 0
                                 WHEN NOT temoin_inscription_administrative THEN 1 ELSE 2 END
         ) AS rn
  FROM contexte WHERE len(chemin) > 0
), flagged AS (
  SELECT r.e, r.f, om.code AS code_pia
  FROM ranked r JOIN objet_maquette om ON om.id = r.e WHERE r.rn = 1 AND r.ia IS TRUE
), emitted AS (
  SELECT th.code_objet_maquette AS code_objet, fl.code_pia, th.code_formation,
         (elems.g IS NOT DISTINCT FROM th.id_formation) AS own
  FROM th JOIN elems ON elems.u = th.id_objet
  JOIN flagged fl ON fl.e = elems.e AND fl.f = th.id_formation
)
SELECT code_objet, code_pia, code_formation, count(*) AS rows
FROM emitted GROUP BY 1, 2, 3 HAVING NOT bool_or(own)
