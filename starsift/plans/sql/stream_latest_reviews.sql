SELECT package_id, review_id, item_no, review, rating,
    first_value(rating) OVER (same ORDER BY fetched_at, item_no) AS first_rating,
    count(*) OVER same AS times_seen
FROM {{feed_reviews}}
WHERE review_id IS NOT NULL
WINDOW same AS (PARTITION BY package_id, review_id)
QUALIFY row_number() OVER (same ORDER BY fetched_at DESC, item_no DESC) = 1
