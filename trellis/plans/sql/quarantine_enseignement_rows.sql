-- Teaching rows the teaching loader refuses, with the first failing reason.
SELECT line_no, code_objet_maquette,
       CASE WHEN code_objet_maquette IS NULL OR libelle_court IS NULL OR libelle_long IS NULL
                 OR code_periode IS NULL OR code_pia IS NULL OR debut_periode IS NULL
                 OR fin_periode IS NULL THEN 'missing_field'
            ELSE 'bad_date' END AS reason
FROM enseignement_csv
WHERE code_objet_maquette IS NULL OR libelle_court IS NULL OR libelle_long IS NULL
   OR code_periode IS NULL OR code_pia IS NULL OR debut_periode IS NULL OR fin_periode IS NULL
   OR NOT coalesce(regexp_full_match(debut_periode, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                   AND try_strptime(debut_periode, '%Y-%m-%d') IS NOT NULL, false)
   OR NOT coalesce(regexp_full_match(fin_periode, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                   AND try_strptime(fin_periode, '%Y-%m-%d') IS NOT NULL, false)
