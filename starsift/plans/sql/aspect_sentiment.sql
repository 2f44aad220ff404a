-- Every cut becomes a line feed. Two "but" can share a space, so those are replaced twice.
WITH marked AS (
    SELECT row_no, regexp_replace(regexp_replace(regexp_replace(
        review, '([.!?;])([\t-\r\x85\p{Z}])', '\1' || chr(10) || '\2', 'g'),
        '([\t-\r\x85\p{Z}])[bB][uU][tT]([\t-\r\x85\p{Z}])', '\1' || chr(10) || '\2', 'g'),
        '([\t-\r\x85\p{Z}])[bB][uU][tT]([\t-\r\x85\p{Z}])', '\1' || chr(10) || '\2', 'g'
    ) AS text
    FROM raw_reviews
), pieces AS MATERIALIZED (
    SELECT review_no, row_number() OVER () AS row_no, review, NULL AS rating
    FROM (SELECT row_no AS review_no, unnest(string_split(text, chr(10))) AS review FROM marked)
    WHERE NOT {{is_blank review}}
), totals AS (
    SELECT review_no, identified_theme, count(*) AS n, sum(compound::DECIMAL(9, 4)) AS total
    FROM pieces
    JOIN {{best_themes pieces}} USING (row_no)
    JOIN {{lexicon_scores pieces}} USING (row_no)
    GROUP BY ALL
)
SELECT review_no AS row_no, identified_theme AS theme, n::INTEGER AS clauses,
    total::DOUBLE / n AS compound,
    CASE WHEN total >= 0.05 * n THEN 'positive' WHEN total <= -0.05 * n THEN 'negative'
        ELSE 'neutral' END AS sentiment_label
FROM totals
