-- Each query as typed, normalised and stemmed.
-- uses: keywords_normalize, keywords_stemming
SELECT keywords, keywords_norm, keywords_stem FROM keywords_normalize JOIN keywords_stemming USING (keywords_norm)
