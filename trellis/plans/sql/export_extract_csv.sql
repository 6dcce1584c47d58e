-- Per exported extract: its records and header line.
SELECT 'formation' AS table_name, (SELECT count(*) FROM ({{build_formation}})) AS data_lines,
       'code,code_periode,libelle_court,libelle_long,debut_periode,fin_periode,debut_accreditation,fin_accreditation,duree_formation_jour,code_domaine_formation,nb_credit_ects,code_niveau_diplome,niveau_entree,niveau_sortie,diplomes,numero_rncp' AS header
UNION ALL
SELECT 'pia', (SELECT count(*) FROM ({{build_pia}})),
       'code,code_formation,code_periode,libelle_court,libelle_long,debut_periode,fin_periode,debut_accreditation,fin_accreditation,duree_formation_jour,code_domaine_formation,nb_credit_ects,code_niveau_diplome,niveau_entree,niveau_sortie,diplomes,numero_rncp'
UNION ALL
SELECT 'enseignement', (SELECT count(*) FROM ({{build_enseignement}})),
       'code_pia,id_objet,code_objet_maquette,id_formation,code_formation,libelle_formation,code_type_objet_formation,libelle_court,libelle_long,code_periode,debut_periode,fin_periode,nb_heure'
