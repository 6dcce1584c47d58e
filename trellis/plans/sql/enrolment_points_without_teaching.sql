-- Distinct (enrolment point, programme) codes of the enrolment-point extract that no teaching row names.
SELECT DISTINCT p.code, p.code_formation
FROM ({{build_pia}}) p
WHERE NOT EXISTS (
  SELECT 1 FROM ({{build_enseignement}}) e
  WHERE e.code_pia = p.code AND e.code_formation = p.code_formation
)
