-- The worth of each token of $1 (row_no, review, position, word, valence, kind, boost).
WITH placed AS (
    SELECT *,
        CASE WHEN regexp_matches(word, '\p{Lu}') AND regexp_matches(review, '\p{Ll}')
            AND NOT regexp_matches(word, '[\p{Ll}\p{Lt}\p{Lm}\p{Lo}]') THEN 0.733 ELSE 0 END
            + lag(boost, 1, 0) OVER text + 0.95 * lag(boost, 2, 0) OVER text
            + 0.9 * lag(boost, 3, 0) OVER text AS emphasis,
        bool_or(kind = 'negate') OVER (text ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS negated,
        min(position) FILTER (lower(word) = 'but') OVER (PARTITION BY row_no) AS turn
    FROM $1
    WINDOW text AS (PARTITION BY row_no ORDER BY position)
)
SELECT row_no, position::INTEGER AS position, word AS token, valence,
    (valence + sign(valence) * emphasis)
    * CASE WHEN negated THEN -0.74 ELSE 1 END
    * CASE WHEN position < turn THEN 0.5 WHEN position > turn THEN 1.5 ELSE 1 END AS worth
FROM placed
WHERE valence <> 0
