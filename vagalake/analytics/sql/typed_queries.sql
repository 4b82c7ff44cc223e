-- Searches per exact text. DuckDB has no NFKD, so "plain" spells out the compatibility characters that people
-- do type: no-break spaces, ordinal signs, the fi ligature and full-width letters.
-- uses: extract_job_searches, extract_cv_searches
SELECT keywords, count(*) AS searches,
       strip_accents(replace(translate(coalesce(array_to_string(
           [if(unicode(c) BETWEEN 65281 AND 65374, chr(unicode(c) - 65248), c) FOR c IN string_split(keywords, '')],
           ''), ''), chr(160) || 'ºª', ' oa'), 'ﬁ', 'fi')) AS plain
FROM (SELECT keywords FROM extract_job_searches UNION ALL SELECT keywords FROM extract_cv_searches)
WHERE keywords IS NOT NULL
GROUP BY keywords
