-- Unit codes found in several active periods, whose fixed-suffix teaching key collides.
SELECT om.code || '-2024' AS cod_ref_com_ens, count(DISTINCT e.code) AS periods,
       list_sort(list(DISTINCT e.code)) AS period_codes, count(*) AS objects
FROM objet_maquette om JOIN espace e ON e.id = om.id_espace
WHERE om.code_type_objet_formation IN ('EC', 'ENS', 'UE') AND e.temoin_active IS TRUE AND e.type_espace = 'P'
GROUP BY om.code HAVING count(DISTINCT e.code) >= 2
