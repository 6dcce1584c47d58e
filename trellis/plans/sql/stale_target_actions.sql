-- Action target rows whose key pair no staged action has.
SELECT t.id, t.cod_ref_com_acn, t.cod_ref_com_acv, t.cod_anu_acn
FROM cible_action t
WHERE NOT EXISTS (SELECT 1 FROM ({{stage_actions}}) s
                  WHERE s.cod_ref_com_acn = t.cod_ref_com_acn AND s.cod_ref_com_acv = t.cod_ref_com_acv)
