-- The verdict on each review in $1 (row_no, review, rating), from the table worths.
WITH totals AS (
    SELECT row_no, sum(worth) AS total FROM worths GROUP BY row_no
), stressed AS (
    SELECT row_no, rating::VARCHAR AS rating_text, {{is_blank review}} AS from_stars,
        len(regexp_extract_all(review, '!')) AS shouts,
        len(regexp_extract_all(review, '\?')) AS questions,
        CASE WHEN abs(total) >= 1e-9 THEN total + sign(total) * (
            0.292 * least(shouts, 4)
            + CASE WHEN questions > 3 THEN 0.96 WHEN questions > 1 THEN 0.18 * questions ELSE 0 END
        ) ELSE 0 END AS s
    FROM $1 LEFT JOIN totals USING (row_no)
)
SELECT row_no, from_stars, round(s / sqrt(s * s + 15), 4) AS compound,
    CASE
        WHEN compound >= 0.05 OR from_stars AND {{whole_stars rating_text}} >= 4 THEN 'positive'
        WHEN compound <= -0.05 OR from_stars AND {{whole_stars rating_text}} <= 2 THEN 'negative'
        ELSE 'neutral'
    END AS sentiment_label,
    CASE WHEN from_stars THEN 0 WHEN sentiment_label = 'neutral' THEN 1 - abs(compound)
        ELSE abs(compound) END AS sentiment_score
FROM stressed
