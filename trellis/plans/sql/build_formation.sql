-- Programme extract: one row per current-period programme and placement of it.
WITH p AS (
  SELECT id, code, date_debut_validite, date_fin_validite,
         (TIMESTAMP '2025-10-01 12:00:00' >= CAST(date_debut_validite AS TIMESTAMP)
          AND TIMESTAMP '2025-10-01 12:00:00' <= CAST(date_fin_validite AS TIMESTAMP)) AS tem_dates
  FROM espace
  WHERE temoin_active IS TRUE AND type_espace = 'P'
), cur AS (
  SELECT * FROM p WHERE code = (SELECT min(code) FROM p WHERE tem_dates)
)
SELECT om.code, cur.code AS code_periode, om.libelle_court, om.libelle_long,
       cur.date_debut_validite AS debut_periode, cur.date_fin_validite AS fin_periode,
       '' AS debut_accreditation, '' AS fin_accreditation,
       CAST(cur.date_fin_validite - cur.date_debut_validite AS INTEGER) AS duree_formation_jour,
       om.code_domaine_formation, ctx.credit_ects AS nb_credit_ects, om.code_niveau_diplome,
       '' AS niveau_entree, '' AS niveau_sortie, '' AS diplomes, '' AS numero_rncp
FROM objet_maquette om
JOIN cur ON om.id_espace = cur.id
LEFT JOIN contexte ctx ON ctx.id_objet_maquette = om.id
WHERE om.code_type_objet_formation = 'FORMATION'
