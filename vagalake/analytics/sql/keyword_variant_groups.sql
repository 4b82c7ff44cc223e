-- uses: keywords_normalize
WITH RECURSIVE queries AS (
    SELECT keywords_norm, sum(searches)::BIGINT AS searches FROM keywords_normalize WHERE keywords_norm <> '' GROUP BY 1
), linkable AS (
    SELECT keywords_norm AS query FROM queries WHERE length(query) BETWEEN 6 AND 60
), links AS MATERIALIZED (
    SELECT a.query, b.query AS other
    FROM linkable a JOIN linkable b ON length(a.query) BETWEEN length(b.query) - 1 AND length(b.query) + 1
    WHERE levenshtein(a.query, b.query) = 1
), reached(query, keywords_norm) AS (
    SELECT keywords_norm, keywords_norm FROM queries
    UNION
    SELECT r.query, other FROM reached r JOIN links l ON l.query = r.keywords_norm
), groups AS (
    SELECT query AS keywords_norm, first(q.keywords_norm ORDER BY searches DESC, q.keywords_norm) AS canonical,
           count(*) AS group_size, sum(searches)::BIGINT AS group_searches
    FROM reached JOIN queries q USING (keywords_norm)
    GROUP BY query
)
SELECT * FROM queries JOIN groups USING (keywords_norm)
