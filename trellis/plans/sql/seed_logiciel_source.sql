-- The source-system table with the loader's own row added when its code is absent.
SELECT id, lib_log_src, cod_log_src, tem_ref_principal FROM logiciel_source
UNION ALL
SELECT 9999, 'PEGASE', 'PEGA', 0
WHERE NOT EXISTS (SELECT 1 FROM logiciel_source WHERE cod_log_src = 'PEGA')
