-- The Portuguese stop words that Spark ships, filled in when the statement is assembled.
SELECT string_split('$stop_words', ' ') AS words
