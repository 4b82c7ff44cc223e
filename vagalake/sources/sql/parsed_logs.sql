-- The request log with its lake day, local time and JSON bodies, each null if it can't be read.
SELECT * EXCLUDE (year, month, day),
       year AS year_text, month AS month_text,
       CASE WHEN regexp_full_match(year || '-' || month || '-' || day, '\d{4}-\d\d-\d\d') AND year <> '0000'
            THEN try_cast(year || '-' || month || '-' || day AS DATE) END AS lake_day,
       CASE WHEN regexp_full_match(log_ts, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
            THEN timezone('America/Sao_Paulo', try_cast(log_ts AS TIMESTAMPTZ)) END AS local_time,
       CASE WHEN json_valid(request_body) THEN request_body END AS request,
       CASE WHEN json_valid(response_body_custom) THEN response_body_custom END AS response,
       CASE WHEN json_valid(x_solr_numresults) THEN x_solr_numresults END AS found
FROM request_logs
