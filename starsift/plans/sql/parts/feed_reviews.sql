SELECT
    * EXCLUDE (review_id),
    {{trimmed text}} AS review,
    score AS rating,
    coalesce(strftime(posted_at, '%Y-%m-%d'), nullif(posted_text[1:10], '')) AS date,
    'Google Play' AS source,
    coalesce(nullif(store_id, ''), nullif(review_id, '')) AS review_id
FROM (SELECT *, coalesce("content", '') AS text FROM feed_items)
