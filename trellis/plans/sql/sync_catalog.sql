-- Outcome counts of the whole load, per target, in load order.
WITH q AS ({{quarantine_pia_rows}}),
qe AS ({{quarantine_enseignement_rows}}),
sa AS ({{stage_activities}}),
sn AS ({{stage_actions}}),
se AS ({{stage_teachings}}),
links AS ({{resolve_link_ids}}),
ok AS (SELECT * FROM links WHERE status = 'ok'),
ta AS (
  SELECT EXISTS (SELECT 1 FROM sa WHERE sa.cod_ref_com_acv = t.cod_ref_com_acv) AS hit FROM cible_activite t
), tn AS (
  SELECT EXISTS (SELECT 1 FROM sn WHERE sn.cod_ref_com_acn = t.cod_ref_com_acn
                 AND sn.cod_ref_com_acv = t.cod_ref_com_acv) AS hit FROM cible_action t
), te AS (
  SELECT EXISTS (SELECT 1 FROM se WHERE se.cod_ref_com_ens = t.cod_ref_com_ens) AS hit FROM cible_enseignement t
), tl AS (
  SELECT EXISTS (SELECT 1 FROM ok WHERE ok.cod_acn = t.cod_acn AND ok.cod_ens = t.cod_ens) AS hit
  FROM cible_action_enseignement t
)
SELECT 'logiciel_source' AS table_name,
       (SELECT CASE WHEN count(*) FILTER (WHERE cod_log_src = 'PEGA') = 0 THEN 1 ELSE 0 END FROM logiciel_source) AS inserted,
       (SELECT count(*) FILTER (WHERE cod_log_src = 'PEGA') FROM logiciel_source) AS updated,
       (SELECT count(*) FILTER (WHERE cod_log_src IS DISTINCT FROM 'PEGA') FROM logiciel_source) AS unchanged,
       0 AS rejected
UNION ALL
SELECT 'cible_activite',
       (SELECT count(*) FROM sa WHERE NOT EXISTS (SELECT 1 FROM cible_activite t WHERE t.cod_ref_com_acv = sa.cod_ref_com_acv)),
       (SELECT count(*) FILTER (WHERE hit) FROM ta),
       (SELECT count(*) FILTER (WHERE NOT hit) FROM ta),
       (SELECT count(*) FROM q WHERE loader = 'activite')
UNION ALL
SELECT 'cible_action',
       (SELECT count(*) FROM sn WHERE NOT EXISTS (SELECT 1 FROM cible_action t WHERE t.cod_ref_com_acn = sn.cod_ref_com_acn
                                                  AND t.cod_ref_com_acv = sn.cod_ref_com_acv)),
       (SELECT count(*) FILTER (WHERE hit) FROM tn),
       (SELECT count(*) FILTER (WHERE NOT hit) FROM tn),
       (SELECT count(*) FROM q WHERE loader = 'action')
UNION ALL
SELECT 'cible_enseignement',
       (SELECT count(*) FROM se WHERE NOT EXISTS (SELECT 1 FROM cible_enseignement t WHERE t.cod_ref_com_ens = se.cod_ref_com_ens)),
       (SELECT count(*) FILTER (WHERE hit) FROM te),
       (SELECT count(*) FILTER (WHERE NOT hit) FROM te),
       (SELECT count(*) FROM qe)
UNION ALL
SELECT 'cible_action_enseignement',
       (SELECT count(*) FROM ok WHERE NOT EXISTS (SELECT 1 FROM cible_action_enseignement t
                                                 WHERE t.cod_acn = ok.cod_acn AND t.cod_ens = ok.cod_ens)),
       (SELECT count(*) FILTER (WHERE hit) FROM tl),
       (SELECT count(*) FILTER (WHERE NOT hit) FROM tl),
       (SELECT count(*) FROM links WHERE status <> 'ok')
