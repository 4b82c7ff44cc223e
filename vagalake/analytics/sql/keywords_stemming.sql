-- uses: query_tokens, word_stems
WITH stemmed AS (
    SELECT keywords_norm, string_agg(stem, ' ' ORDER BY place) AS stems
    FROM (SELECT keywords_norm, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM query_tokens)
    JOIN word_stems USING (word)
    GROUP BY keywords_norm
)
SELECT keywords_norm, len(words)::INT AS token_count, coalesce(stems, '') AS keywords_stem, searches
FROM query_tokens LEFT JOIN stemmed USING (keywords_norm)
