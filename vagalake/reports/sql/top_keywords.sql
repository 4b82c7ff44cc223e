-- uses: report_job_keywords, report_cv_keywords
SELECT channel, period,
       row_number() OVER (PARTITION BY channel, period ORDER BY searches DESC, keywords_stem)::INT AS place,
       keywords_stem, searches, ids
FROM (SELECT 'Busca de Vagas' AS channel, * FROM report_job_keywords
      UNION ALL SELECT 'Recrutamento Perfeito', * FROM report_cv_keywords)
WHERE keywords_stem <> ''
QUALIFY place <= 20
