-- uses: strict_words, word_stems
WITH joined AS (
    SELECT keywords, string_agg(word, ' ' ORDER BY place) AS norm, string_agg(stem, ' ' ORDER BY place) AS stems
    FROM (SELECT keywords, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM strict_words)
    JOIN word_stems USING (word)
    GROUP BY keywords
)
SELECT keywords, coalesce(norm, '') AS strict_norm, coalesce(stems, '') AS strict_stem, searches
FROM strict_words LEFT JOIN joined USING (keywords)
