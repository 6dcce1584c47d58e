-- Activity target rows whose key no staged activity has.
SELECT t.id, t.cod_ref_com_acv, t.dat_cre_acv
FROM cible_activite t
WHERE NOT EXISTS (SELECT 1 FROM ({{stage_activities}}) s WHERE s.cod_ref_com_acv = t.cod_ref_com_acv)
