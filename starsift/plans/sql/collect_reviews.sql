WITH unseen AS (
    SELECT *, [(sort_order <> 'NEWEST')::INTEGER, page_no, slot_no, item_no] AS reading_order
    FROM {{feed_reviews}} JOIN bank_apps USING (package_id)
    WHERE sort_order IN ('NEWEST', 'MOST_RELEVANT')
    QUALIFY review_id IS NULL
        OR row_number() OVER (PARTITION BY run_id, bank_id, review_id ORDER BY reading_order) = 1
)
SELECT run_id, bank,
    (row_number() OVER (PARTITION BY run_id, bank_id ORDER BY reading_order))::INTEGER
        AS collect_no,
    item_no, review, rating, date, app_name, source, review_id
FROM unseen
QUALIFY collect_no <= 550
