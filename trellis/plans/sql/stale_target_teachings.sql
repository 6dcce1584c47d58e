-- Teaching target rows whose key no staged teaching has.
SELECT t.cod_ens, t.cod_ref_com_ens, t.tem_en_sve_ens
FROM cible_enseignement t
WHERE NOT EXISTS (SELECT 1 FROM ({{stage_teachings}}) s WHERE s.cod_ref_com_ens = t.cod_ref_com_ens)
