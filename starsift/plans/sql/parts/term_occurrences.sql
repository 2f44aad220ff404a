-- One row per occurrence of a word or word pair in $1 (doc, grp, text).
WITH kept AS (
    SELECT * FROM (
        SELECT doc, grp, unnest(list) AS word, generate_subscripts(list, 1) AS position
        FROM (SELECT *, regexp_extract_all({{normalized_text text}}, '[a-z0-9]+') AS list FROM $1)
    )
    WHERE length(word) > 1 AND word NOT IN (SELECT token FROM stop_words)
)
SELECT doc, grp, word AS term FROM kept
UNION ALL
SELECT doc, grp, word || ' ' || lead(word) OVER (PARTITION BY doc ORDER BY position) AS term
FROM kept
QUALIFY term IS NOT NULL
