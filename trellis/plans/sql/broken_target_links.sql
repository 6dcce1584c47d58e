-- Bridge rows pointing at nothing, or whose stored keys disagree with their rows.
SELECT l.cod_acn, l.cod_ens, l.cod_ref_com_acn, l.cod_ref_com_ens,
       CASE WHEN l.cod_acn IS NULL OR l.cod_ens IS NULL THEN 'null_id'
            WHEN a.id IS NULL THEN 'unknown_action'
            WHEN t.cod_ens IS NULL THEN 'unknown_teaching'
            WHEN l.cod_ref_com_acn IS DISTINCT FROM a.cod_ref_com_acn THEN 'action_key_mismatch'
            ELSE 'teaching_key_mismatch' END AS problem
FROM cible_action_enseignement l
LEFT JOIN cible_action a ON a.id = l.cod_acn
LEFT JOIN cible_enseignement t ON t.cod_ens = l.cod_ens
WHERE l.cod_acn IS NULL OR l.cod_ens IS NULL OR a.id IS NULL OR t.cod_ens IS NULL
   OR l.cod_ref_com_acn IS DISTINCT FROM a.cod_ref_com_acn
   OR l.cod_ref_com_ens IS DISTINCT FROM t.cod_ref_com_ens
