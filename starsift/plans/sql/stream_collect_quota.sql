WITH sighted AS (
    SELECT *, review_id IS NULL
        OR item_no = min(item_no) OVER (PARTITION BY run_id, package_id, review_id) AS is_new
    FROM {{feed_reviews}}
), counted AS (
    SELECT *, count(*) FILTER (is_new) OVER (
        PARTITION BY run_id, package_id ORDER BY item_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS taken
    FROM sighted
)
SELECT run_id, package_id, count(*) FILTER (taken < 550 AND is_new) AS accepted,
    count(*) FILTER (taken < 550 AND NOT is_new) AS repeats,
    count(*) FILTER (taken >= 550) AS surplus,
    max(item_no) FILTER (taken = 549 AND is_new) AS filled_at
FROM counted
GROUP BY run_id, package_id
