SELECT item_no, review, rating, date, bank, app_name, source, review_id
FROM {{feed_reviews}} LEFT JOIN bank_apps USING (package_id)
QUALIFY row_number() OVER (PARTITION BY item_no ORDER BY bank_id) = 1
