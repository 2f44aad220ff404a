WITH banks AS (
    SELECT bank FROM scored_reviews WHERE bank IS NOT NULL UNION SELECT bank FROM bank_apps
), label_lists AS (
    SELECT bank, list({'label': sentiment_label, 'n': n} ORDER BY n DESC, first_id) AS counts
    FROM (
        SELECT bank, sentiment_label, count(*) AS n, min(review_id) AS first_id
        FROM scored_reviews
        GROUP BY ALL
    )
    GROUP BY bank
)
SELECT bank, count(review_id) AS n, avg(rating) AS avg_rating,
    coalesce(any_value(counts), []) AS sentiment_counts,
    count(*) FILTER {{is_praise}} AS driver_count, count(*) FILTER {{is_complaint}} AS pain_count
FROM banks LEFT JOIN scored_reviews USING (bank) LEFT JOIN label_lists USING (bank)
GROUP BY bank
