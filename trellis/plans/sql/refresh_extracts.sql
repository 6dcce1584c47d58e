-- Row counts of the four rebuilt extract tables.
SELECT 'periode' AS table_name, (SELECT count(*) FROM ({{build_periode}})) AS row_count
UNION ALL SELECT 'formation', (SELECT count(*) FROM ({{build_formation}}))
UNION ALL SELECT 'pia', (SELECT count(*) FROM ({{build_pia}}))
UNION ALL SELECT 'enseignement', (SELECT count(*) FROM ({{build_enseignement}}))
