-- Credits of each current programme's distinct placements per path depth, and the credits it promises.
WITH prog AS (SELECT id, code FROM ({{scope_current_period}}) WHERE code_type_objet_formation = 'FORMATION'),
placed AS (
  SELECT chemin[1] AS id_formation, id_objet_maquette, chemin, max(credit_ects) AS c
  FROM contexte WHERE len(chemin) > 0 GROUP BY 1, 2, 3
)
SELECT prog.id, prog.code, len(placed.chemin) AS depth, count(*) AS placements, sum(placed.c) AS credits,
       (SELECT max(credit_ects) FROM contexte WHERE id_objet_maquette = prog.id) AS promised_credits
FROM prog JOIN placed ON placed.id_formation = prog.id
GROUP BY 1, 2, 3
