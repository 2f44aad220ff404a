SELECT bank_id, coalesce(strftime(review_date, '%Y-%m'), 'unknown') AS month,
    count(*) AS review_count, count(DISTINCT review_id) AS distinct_reviews,
    min(review_date) AS first_date, max(review_date) AS last_date
FROM stored_reviews
WHERE bank_id IS NOT NULL
GROUP BY ALL
