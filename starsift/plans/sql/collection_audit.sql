WITH expected AS (
    SELECT bank_id, bank, package_id,
        unnest((SELECT list(DISTINCT run_id) FROM feed_items)) AS run_id
    FROM bank_apps
), counts AS (
    SELECT run_id, bank, count(item_no) AS fetched,
        count(item_no) - count(review_id) AS without_id,
        count(review_id) - count(DISTINCT review_id) AS repeats,
        count(DISTINCT review_id) FILTER (sort_order = 'NEWEST')
            + count(item_no) FILTER (sort_order = 'NEWEST' AND review_id IS NULL) AS first_pass
    FROM expected LEFT JOIN (
        SELECT * FROM {{feed_reviews}} WHERE sort_order IN ('NEWEST', 'MOST_RELEVANT')
    ) USING (run_id, package_id)
    GROUP BY run_id, bank_id, bank
)
SELECT run_id, bank, fetched, without_id, repeats, least(fetched - repeats, 550) AS collected,
    collected - least(first_pass, 550) AS from_second_pass, 550 - collected AS shortfall
FROM counts
