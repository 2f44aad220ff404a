-- The lexicon words of the reviews in $1 (row_no, review), with their worth in context.
WITH pieces AS (
    SELECT row_no, review, unnest(list) AS piece, generate_subscripts(list, 1) AS position
    FROM (SELECT *, regexp_extract_all(review, '[^\t-\r\x85\p{Z}]+') AS list FROM $1)
), tokens AS (
    SELECT *, regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS core,
        CASE WHEN length(core) > 2 THEN core ELSE piece END AS word
    FROM pieces
), known AS (
    SELECT tokens.*, valence, kind,
        CASE WHEN valence IS NOT NULL THEN 0 WHEN kind = 'boost' THEN 0.293
            WHEN kind = 'dampen' THEN -0.293 ELSE 0 END::DOUBLE AS boost
    FROM tokens
    LEFT JOIN lexicon_words ON lexicon_words.token = lower(word)
    LEFT JOIN modifier_words ON modifier_words.token = lower(word)
)
SELECT * FROM {{worths_in_context known}}
