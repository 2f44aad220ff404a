SELECT item.*
FROM {{normalize_feed}} AS item JOIN feed_items USING (item_no)
WHERE bank IS NOT NULL
QUALIFY item.review_id IS NULL
    OR item_no = min(item_no) OVER (PARTITION BY package_id, item.review_id)
