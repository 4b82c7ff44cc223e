-- One row per job shown to a known candidate at a known time.
-- uses: extract_job_searches
SELECT usr_id, search_datetime, keywords, is_pja, unnest(string_split(jobids, ',')) AS shown,
       generate_subscripts(string_split(jobids, ','), 1)::INT AS result_rank
FROM extract_job_searches
WHERE usr_id IS NOT NULL AND search_datetime IS NOT NULL
