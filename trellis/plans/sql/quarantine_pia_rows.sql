-- Enrolment-point rows each loader refuses, with the first failing reason.
WITH rows AS (
  SELECT *,
    (debut_periode <> '' AND NOT coalesce(regexp_full_match(debut_periode, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
        AND try_strptime(debut_periode, '%Y-%m-%d') IS NOT NULL, false)) AS bad_start,
    (fin_periode <> '' AND NOT coalesce(regexp_full_match(fin_periode, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
        AND try_strptime(fin_periode, '%Y-%m-%d') IS NOT NULL, false)) AS bad_end
  FROM pia_csv
)
SELECT line_no, code, 'activite' AS loader, 'missing_field' AS reason
FROM rows WHERE code IS NULL OR libelle_long IS NULL OR libelle_court IS NULL
UNION ALL
SELECT line_no, code, 'action' AS loader,
       CASE WHEN code IS NULL OR libelle_long IS NULL OR code_periode IS NULL
                 OR debut_periode IS NULL OR fin_periode IS NULL THEN 'missing_field'
            ELSE 'bad_date' END AS reason
FROM rows
WHERE code IS NULL OR libelle_long IS NULL OR code_periode IS NULL OR debut_periode IS NULL
   OR fin_periode IS NULL OR bad_start OR bad_end
