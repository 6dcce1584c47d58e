-- The teaching extract for every active period code, each standing in turn as the current one.
WITH p AS (
  SELECT id, code, date_debut_validite, date_fin_validite
  FROM espace WHERE temoin_active IS TRUE AND type_espace = 'P'
), units AS (
  SELECT om.*, p.code AS code_periode, p.date_debut_validite AS debut_periode,
         p.date_fin_validite AS fin_periode
  FROM objet_maquette om JOIN p ON om.id_espace = p.id
  WHERE om.code_type_objet_formation IN ('EC', 'ENS', 'UE')
), pairs AS (
  SELECT id_objet_maquette AS u, chemin[1] AS f, count(*) AS n
  FROM contexte WHERE len(chemin) > 0 GROUP BY 1, 2
), secs AS (
  SELECT id_objet_maquette AS u, sum(volume_horaire) AS s FROM formats_enseignement GROUP BY 1
), th AS (
  SELECT units.id AS id_objet, units.code AS code_objet_maquette, form.id AS id_formation,
         form.code AS code_formation, form.libelle_court AS libelle_formation,
         units.code_type_objet_formation, units.libelle_court, units.libelle_long,
         units.code_periode, units.debut_periode, units.fin_periode,
         CAST((pairs.n * secs.s) // 3600 AS BIGINT) AS nb_heure
  FROM units
  JOIN pairs ON pairs.u = units.id
  JOIN objet_maquette form ON form.id = pairs.f
  LEFT JOIN secs ON secs.u = units.id
), elems AS (
  SELECT id_objet_maquette AS u, unnest(chemin) AS e FROM contexte WHERE chemin IS NOT NULL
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
  FROM ranked r JOIN objet_maquette om ON om.id = r.e
  WHERE r.rn = 1 AND r.ia IS TRUE
), uep AS (
  SELECT th.code_objet_maquette AS code_objet, fl.code_pia, th.code_formation, th.code_periode
  FROM th
  JOIN elems ON elems.u = th.id_objet
  JOIN flagged fl ON fl.e = elems.e AND fl.f = th.id_formation
)
SELECT uep.code_pia, th.*
FROM th JOIN uep
  ON th.code_objet_maquette = uep.code_objet AND th.code_formation = uep.code_formation
 AND th.code_periode = uep.code_periode
