WITH marked AS (
    SELECT *, review IS DISTINCT FROM lag(review) OVER same
        OR rating IS DISTINCT FROM lag(rating) OVER same AS changed
    FROM {{feed_reviews}}
    WHERE review_id IS NOT NULL
    WINDOW same AS (PARTITION BY package_id, review_id ORDER BY fetched_at, item_no)
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (
        PARTITION BY package_id, review_id ORDER BY fetched_at, item_no
    ) AS version_no
    FROM marked
)
SELECT package_id, review_id, version_no::INTEGER AS version_no, review, rating,
    min(fetched_at) AS valid_from, lead(min(fetched_at)) OVER versions AS valid_to,
    count(*) AS times_seen, rating - lag(rating) OVER versions AS rating_change
FROM numbered
GROUP BY package_id, review_id, version_no, review, rating
WINDOW versions AS (PARTITION BY package_id, review_id ORDER BY version_no)
