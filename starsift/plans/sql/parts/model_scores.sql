-- The word model's verdict on each review in $1 (row_no, review, rating).
WITH sums AS (
    SELECT row_no, sum(weight) AS z
    FROM (
        SELECT row_no, unnest(regexp_extract_all(lower(review[1:512]), '[a-z]+')) AS token FROM $1
    )
    JOIN classifier_weights USING (token)
    GROUP BY row_no
)
SELECT row_no,
    CASE
        WHEN {{is_blank review}} AND {{whole_stars rating_text}} >= 4 THEN 'positive'
        WHEN {{is_blank review}} AND {{whole_stars rating_text}} <= 2 THEN 'negative'
        WHEN sentiment_score <= 0.55 THEN 'neutral'
        WHEN z > 0 THEN 'positive'
        ELSE 'negative'
    END AS sentiment_label,
    sentiment_score
FROM (
    SELECT *, rating::VARCHAR AS rating_text, 1 / (1 + exp(-abs(coalesce(z, 0)))) AS sentiment_score
    FROM $1 LEFT JOIN sums USING (row_no)
)
