-- Enrolment-point codes on several extract rows, with their label variants.
WITH g AS (
  SELECT code, count(*) AS rows,
         count(DISTINCT (libelle_court, libelle_long)) AS label_variants,
         min(line_no) AS first_line_no, max(line_no) AS last_line_no
  FROM pia_csv WHERE code IS NOT NULL GROUP BY code HAVING count(*) >= 2
)
SELECT g.*, (f.libelle_court IS DISTINCT FROM l.libelle_court
             OR f.libelle_long IS DISTINCT FROM l.libelle_long) AS first_last_differ
FROM g JOIN pia_csv f ON f.line_no = g.first_line_no JOIN pia_csv l ON l.line_no = g.last_line_no
