WITH used AS (
    SELECT * FROM scored_reviews WHERE bank IS NOT NULL AND sentiment_label IS NOT NULL
), cells AS (
    SELECT bank, total, unnest((SELECT list(DISTINCT sentiment_label) FROM used)) AS sentiment_label
    FROM (SELECT bank, count(*) AS total FROM used GROUP BY bank)
)
SELECT bank, sentiment_label, count(review_id) AS review_count, 100 * review_count / total AS pct
FROM cells LEFT JOIN used USING (bank, sentiment_label)
GROUP BY bank, sentiment_label, total
