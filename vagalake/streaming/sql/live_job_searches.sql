-- uses: extract_job_searches, keywords_normalize, query_tags
SELECT s.* EXCLUDE (aux_id), keywords_norm, query_classification_tags
FROM extract_job_searches s
LEFT JOIN keywords_normalize USING (keywords)
LEFT JOIN query_tags USING (query_classification)
