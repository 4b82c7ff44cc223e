-- One row per logged request and probe that it passes, with its channel and status class.
-- uses: parsed_logs
WITH hits AS (
    SELECT *, 'busca_de_vagas' AS origin FROM parsed_logs
    WHERE engine = 'job-search' AND uri <> '/1.0/search/jobs/related-search'
      AND NOT contains(request_body, 'comm_jobalert')
    UNION ALL
    SELECT *, 'auto_apply' FROM parsed_logs WHERE engine = 'job-search' AND uri = '/1.0/search/jobs/auto-apply'
    UNION ALL
    SELECT *, 'aviso_de_vagas' FROM parsed_logs WHERE engine = 'job-search' AND contains(request_body, 'comm_jobalert')
    UNION ALL
    SELECT * EXCLUDE (mailings),
           coalesce('registry_' || [m FOR m IN mailings IF contains(uri, '/v2/delivery/registry/' || m)][1],
                    [m FOR m IN mailings IF contains(uri, '/v2/delivery/recs/' || m)][1]) AS origin
    FROM (SELECT *, ['sugestao_delivery_ativos', 'sugestao_delivery_inativos', 'aviso_de_vagas'] AS mailings
          FROM parsed_logs)
    WHERE engine = 'recs-delivery' AND origin IS NOT NULL
    UNION ALL
    SELECT *, request ->> '$.context.origin' FROM parsed_logs WHERE engine IN ('recs-candidate', 'recs-hirer')
    UNION ALL
    SELECT *, 'similar_jobs' FROM parsed_logs WHERE engine = 'similar-jobs'
    UNION ALL
    SELECT *, 'vagas_gratis' FROM parsed_logs WHERE engine = 'hirer-scorer'
    UNION ALL
    SELECT *, 'talent_search' FROM parsed_logs WHERE engine = 'talent-search'
), channels(origin, channel) AS (
    VALUES ('busca_de_vagas', 'Busca de Vagas'),
           ('sugestao', 'Sugestão de Vagas'),
           ('app_home_candidate', 'Sugestão de Vagas'),
           ('sugestao_mobile', 'Sugestão de Vagas'),
           ('sugestao_delivery_ativos', 'Sugestão Delivery'),
           ('registry_sugestao_delivery_ativos', 'Sugestão Delivery'),
           ('aviso_de_vagas', 'Aviso de Vagas'),
           ('registry_aviso_de_vagas', 'Aviso de Vagas'),
           ('similar_jobs', 'Vagas Similares'),
           ('auto_apply', 'Auto-Apply'),
           ('vagas_gratis', 'Vagas Gratis'),
           ('triagem-auto', 'Triagem'),
           ('rp-light', 'RP Light'),
           ('talent_search', 'Recrutamento Perfeito')
)
SELECT lake_day AS log_date, local_time, engine, h.origin, status, coalesce(channel, 'Outros') AS channel,
       CASE WHEN regexp_full_match(status, '[1-5]\d\d')
            THEN ['Information', 'Success', 'Redirect', 'Client Error', 'Server Error'][status[1]::INT]
       END AS status_label
FROM hits h
LEFT JOIN channels c
       ON h.origin = c.origin AND (channel <> 'Aviso de Vagas' OR engine IN ('job-search', 'recs-delivery'))
WHERE lake_day IS NOT NULL
