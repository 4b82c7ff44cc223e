-- The daily summaries of the report's four sections, for the channels that have a page.
-- uses: report_applies, report_contacts_applies, report_contacts, report_service_health
SELECT * RENAME (month AS month_num)
FROM (
    SELECT 'applies' AS section, report_channel AS channel, applies AS stats, * FROM report_applies
    UNION ALL BY NAME
    SELECT 'contacts-applies' AS section, report_channel AS channel, contacts AS stats, * FROM report_contacts_applies
    UNION ALL BY NAME
    SELECT 'contacts' AS section, origem AS channel, contacts AS stats, * FROM report_contacts
    UNION ALL BY NAME
    SELECT 'logs' AS section, status_hits AS stats, * FROM report_service_health
)
WHERE section <> 'contacts' AND channel IN ('Busca de Vagas', 'Sugestão de Vagas', 'Sugestão Delivery',
                                            'Aviso de Vagas', 'Vagas Similares', 'Auto-Apply')
   OR section IN ('contacts', 'logs') AND channel IN ('Recrutamento Perfeito', 'Vagas Gratis', 'Triagem')
