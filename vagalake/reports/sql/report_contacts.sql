-- uses: enrich_contacts, report_days
WITH kept AS (
    SELECT * FROM enrich_contacts JOIN report_days ON cal_date = contact_date
    WHERE coalesce(emp_id NOT IN (901, 902), true)
      AND list_bool_or([contains(descricao, counted) FOR counted IN [
          'Aba Contato - Deslogado', 'Agendamento de entrevista', 'Convite para vaga', 'Envio de mensagem',
          'Impressão de curriculo', 'Marcação', 'Movimentação de Etapa', 'Visualização dos dados de contato']])
), counted AS (
    SELECT origem, subscription, cal_date,
           count(*) AS contacts, count(DISTINCT [usr_id]) AS ids
    FROM kept GROUP BY ALL
    UNION ALL
    SELECT *, unnest((SELECT list(cal_date) FROM report_days ANTI JOIN kept USING (cal_date))), 0, 0
    FROM (SELECT DISTINCT origem, subscription FROM kept)
)
SELECT origem, subscription, year, month, day, contacts, ids,
       contacts / greatest(ids, 1) AS contacts_per_ids, day_type
FROM counted JOIN report_days USING (cal_date)
