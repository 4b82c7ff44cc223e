-- uses: typed_queries, stop_words
SELECT keywords,
       coalesce(array_to_string([
           word FOR word IN regexp_extract_all(regexp_replace(lower(plain), '[!/,."-]|[^\x00-\x7F]', '', 'g'), '\S+')
           IF NOT list_contains(words, word)], ' '), '') AS keywords_norm,
       searches
FROM (SELECT *, (SELECT words FROM stop_words) AS words FROM typed_queries)
