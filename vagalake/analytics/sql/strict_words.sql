-- The words of each query's strict normal form.
-- uses: typed_queries, stop_words
WITH spelt AS (
    SELECT *, (SELECT [strip_accents(word) FOR word IN words] FROM stop_words) AS unwanted,
           translate(replace(replace(replace(lower(plain), 'ß', 'ss'), 'æ', 'ae'), 'œ', 'oe'), 'øđł', 'odl') AS text
    FROM typed_queries
)
SELECT keywords, searches,
       [word FOR word IN regexp_extract_all(regexp_replace(text, '[0-9[:punct:]]', '', 'g'), '[^\s\p{Z}]+')
        IF NOT list_contains(unwanted, word)] AS words
FROM spelt
