-- Unit codes that appear or disappear between periods 2024-2025 and 2025-2026.
WITH codes AS (
  SELECT DISTINCT e.code AS period, om.code
  FROM objet_maquette om JOIN espace e ON e.id = om.id_espace
  WHERE om.code_type_objet_formation IN ('EC', 'ENS', 'UE') AND e.code IN ('2024-2025', '2025-2026')
)
SELECT code, CASE WHEN bool_or(period = '2025-2026') THEN 'added' ELSE 'removed' END AS status
FROM codes GROUP BY code HAVING count(DISTINCT period) = 1
