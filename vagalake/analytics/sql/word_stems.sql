-- The Snowball Portuguese stem of every word that was searched for, step by step as the algorithm is published.
-- rv, r1 and r2 are the numbers of letters before each region.
-- uses: query_tokens, strict_words
WITH words AS (
    SELECT unnest(words) AS word FROM query_tokens UNION SELECT unnest(words) FROM strict_words
), regions AS MATERIALIZED (
    SELECT word,
           CASE WHEN regexp_matches(word, '^.[^aeiou]') THEN length(regexp_extract(word, '^..[^aeiou]*.?'))
                WHEN regexp_matches(word, '^[aeiou]{2}') THEN length(regexp_extract(word, '^[aeiou]*.?'))
                ELSE 3 END AS rv,
           length(regexp_extract(word, '^[^aeiou]*[aeiou]*.?')) AS r1,
           length(regexp_extract(word, '^[^aeiou]*[aeiou]*.?[^aeiou]*[aeiou]*.?')) AS r2
    FROM words
), first_step AS MATERIALIZED (
    SELECT *, word[rv + 1:] AS in_rv, word[r1 + 1:] AS in_r1, word[r2 + 1:] AS in_r2,
           length(regexp_extract(in_r2,
               '(ezas?|ic[oa]s?|ismos?|istas?|os[oa]s?|[ai]mentos?|ador(a|as|es)?|antes?)$')) AS plain_ending,
           CASE WHEN plain_ending > 0 THEN plain_ending
                WHEN regexp_matches(in_r2, 'logias?$') THEN length(regexp_extract(in_r2, 'ias?$'))
                WHEN suffix(in_r1, 'amente')
                THEN 6 + length(regexp_extract(in_r2, '(ativ|iv|os|ic|ad)amente$', 1))
                WHEN suffix(in_r2, 'mente') THEN 5 + length(regexp_extract(in_r2, '(ante|avel)mente$', 1))
                WHEN regexp_matches(in_r2, 'idades?$') THEN length(regexp_extract(in_r2, '(abil|ic|iv)?idades?$'))
                WHEN regexp_matches(in_r2, 'iv[ao]s?$') THEN length(regexp_extract(in_r2, '(at)?iv[ao]s?$'))
                WHEN regexp_matches(in_rv, 'iras?$') AND regexp_matches(word, 'eiras?$')
                THEN length(regexp_extract(word, 'as?$'))
                ELSE length(regexp_extract(in_rv,
                    '([ai]d[ao]s?|[aei]ndo|[aei]r|[aei]ri?a[sm]?|[aei]r(eis?|em|es|des|e?mos)|(ava|ia)[sm]?'
                    || '|[aei]sse[sm]?|[aei]stes?|[ae][sm]|[ae]?is|ei|[aei]mos|[eio]u)$'))
           END AS cut,
           word[:length(word) - cut] AS shortened
    FROM regions
), residual_step AS MATERIALIZED (
    SELECT word, rv,
           CASE WHEN cut = 0 THEN word[:length(word) - length(regexp_extract(in_rv, '(os|a|i|o)$'))]
                WHEN suffix(shortened, 'ci') AND length(shortened) > rv THEN shortened[:-2]
                ELSE shortened END AS form
    FROM first_step
)
SELECT word,
       CASE WHEN regexp_matches(form, '(gue|cie)$') AND length(form) > rv + 1 THEN form[:-3]
            WHEN suffix(form, 'e') AND length(form) > rv THEN form[:-2]
            ELSE form END AS stem
FROM residual_step
