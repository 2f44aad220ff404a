WITH RECURSIVE idioms(entry, valence) AS (
    VALUES ('fed up', -2.2::DOUBLE), ('not working', -2), ('still no', -1),
        ('still no option', -1.5), ('would like', 0), ('at once', 1), ('expires at once', -1.5),
        ('👍', 2), ('❤', 3), ('👎', -2), ('😡', -3)
), texts AS (
    SELECT row_no, regexp_extract_all(
        regexp_replace(review, '([👍❤👎😡])[\x{FE0F}\x{1F3FB}-\x{1F3FF}]*', ' \1 ', 'g'),
        '[^\t-\r\x85\p{Z}]+'
    ) AS list
    FROM raw_reviews
), pieces AS MATERIALIZED (
    SELECT row_no, unnest(list) AS piece, generate_subscripts(list, 1) AS position FROM texts
), runs AS (
    SELECT row_no, position, unnest([1, 2, 3]) AS size, unnest([piece, pair, triple]) AS run
    FROM (
        SELECT *, piece || ' ' || lead(piece) OVER text AS pair,
            pair || ' ' || lead(piece, 2) OVER text AS triple
        FROM pieces WINDOW text AS (PARTITION BY row_no ORDER BY position)
    )
), longest AS MATERIALIZED (
    SELECT * FROM runs
    JOIN idioms ON entry = regexp_replace(lower(run), '^[[:punct:]]+|[[:punct:]]+$', '', 'g')
    QUALIFY size = max(size) OVER (PARTITION BY row_no, position)
), walk(row_no, position, onward) AS (
    SELECT DISTINCT row_no, 0::BIGINT, 1::BIGINT FROM longest
    UNION ALL
    SELECT row_no, min(longest.position), arg_min(longest.position + size, longest.position)
    FROM walk JOIN longest USING (row_no) WHERE longest.position >= onward GROUP BY row_no
), matches AS MATERIALIZED (
    SELECT * FROM longest JOIN walk USING (row_no, position)
), others AS (
    SELECT *, regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS core,
        if(length(core) > 2, core, piece) AS word
    FROM pieces ANTI JOIN matches ON matches.row_no = pieces.row_no
        AND pieces.position >= matches.position AND pieces.position < onward
), merged AS (
    SELECT row_no, position, word, valence, kind,
        CASE WHEN valence IS NOT NULL THEN 0 WHEN kind = 'boost' THEN 0.293
            WHEN kind = 'dampen' THEN -0.293 ELSE 0 END::DOUBLE AS boost
    FROM others
    LEFT JOIN lexicon_words ON lexicon_words.token = lower(word)
    LEFT JOIN modifier_words ON modifier_words.token = lower(word)
    UNION ALL SELECT row_no, position, run, valence, NULL, 0 FROM matches
), known AS (
    SELECT merged.*, review FROM merged JOIN raw_reviews USING (row_no)
), worths AS {{worths_in_context known}}
SELECT row_no, coalesce(found, []) AS matched, compound, sentiment_label
FROM {{verdicts_of_worths raw_reviews}}
LEFT JOIN (SELECT row_no, list(entry ORDER BY position) AS found FROM matches GROUP BY row_no)
    USING (row_no)
