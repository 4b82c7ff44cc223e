-- The tokens of each normalised query.
-- uses: keywords_normalize
SELECT keywords_norm, sum(searches)::BIGINT AS searches,
       regexp_extract_all(regexp_replace(keywords_norm, '([()\[\]{}<>;:?@#$%&*])', ' \1 ', 'g'), '\S+') AS words
FROM keywords_normalize
GROUP BY keywords_norm
