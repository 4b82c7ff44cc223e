-- uses: extract_job_searches
SELECT query_classification,
       array_to_string([regexp_extract(part, '([\pL\pN_]+):', 1) FOR part IN string_split(query_classification, ',')],
                       '-') AS query_classification_tags,
       count(*) AS searches
FROM extract_job_searches
WHERE query_classification IS NOT NULL
GROUP BY query_classification
