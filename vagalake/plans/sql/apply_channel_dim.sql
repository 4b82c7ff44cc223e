WITH routes AS (
    SELECT origin_id, lower(send_channel_code) AS sent_by,
           CASE WHEN lower(origin_code) LIKE '%sugestao%' AND lower(access_code) LIKE '%email%'
                THEN 'sugestao-delivery'
                WHEN lower(origin_code) LIKE '%aviso%' AND access_code IS NOT NULL THEN 'aviso-delivery'
                WHEN lower(origin_code) LIKE '%app-busca%' THEN 'busca-de-vagas'
                ELSE lower(origin_code) END AS route
    FROM dim_origin
)
SELECT origin_id,
       CASE WHEN route = '' THEN 'Outros'
            WHEN route = 'auto-apply' THEN 'Auto-Apply'
            WHEN sent_by = 'super-apply' THEN 'Super-Apply'
            ELSE coalesce((
                SELECT arg_min(channel, priority)
                FROM (VALUES (1, 'Busca de Vagas', 'busca-de-vagas'),
                             (1, 'Busca de Vagas', 'caixa-de-busca-home-logada'),
                             (2, 'Sugestão de Vagas', 'sugestao-de-vagas'),
                             (2, 'Sugestão de Vagas', 'app-recomendacao-vagas'),
                             (2, 'Sugestão de Vagas', 'recomendacao-de-vagas'),
                             (3, 'Sugestão Delivery', 'sugestao-delivery'),
                             (4, 'Aviso de Vagas', 'avisos-e-buscas-salvas'),
                             (4, 'Aviso de Vagas', 'aviso-delivery'),
                             (5, 'Push Notification', 'convite-candidato-compativel'),
                             (6, 'Vagas Similares', 'vagas-similares')) AS rules(priority, channel, fragment)
                WHERE contains(route, fragment)
            ), 'Outros') END AS report_channel
FROM routes
