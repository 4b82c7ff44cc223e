-- uses: enrich_applies, enrich_contacts, extract_job_postings, extract_service_health
WITH summaries(request, group_1, group_2, stats, ids) AS (
    SELECT 'qualified', report_channel, is_holiday::VARCHAR, count(*), count(DISTINCT [vag_id])
    FROM enrich_applies LEFT JOIN dim_date ON cal_date = apply_date
    WHERE score >= 0.75 AND apply_date BETWEEN '2023-04-01' AND '2024-03-31'
    GROUP BY ALL
    UNION ALL
    SELECT 'hirers', origem, organisation, count(*), count(DISTINCT [recruiter_id])
    FROM enrich_contacts c LEFT JOIN extract_job_postings USING (vag_id)
    WHERE year(contact_date) IN (2022, 2023) AND month(contact_date) >= 10
      AND coalesce(c.emp_id NOT IN (901, 902), true)
      AND list_bool_or([contains(descricao, counted) FOR counted IN [
          'Aba Contato - Deslogado', 'Agendamento de entrevista', 'Convite para vaga', 'Envio de mensagem',
          'Impressão de curriculo', 'Marcação', 'Movimentação de Etapa', 'Visualização dos dados de contato']])
    GROUP BY ALL
    UNION ALL
    SELECT 'errors', channel, status_label, sum(status_hit)::BIGINT, NULL
    FROM extract_service_health
    WHERE status_label IN ('Client Error', 'Server Error') AND log_date BETWEEN '2023-04-01' AND '2023-08-31'
    GROUP BY ALL
)
SELECT *, stats / ids AS stats_per_ids FROM summaries
