SELECT review_id, rule, count(*) AS bad_rows
FROM (
    SELECT review_id, unnest([
        CASE WHEN copies > 1 THEN 'duplicate_key' END,
        CASE WHEN bank_id IS NULL THEN 'null_bank' WHEN bank_name IS NULL THEN 'unknown_bank' END,
        CASE WHEN review_text IS NULL THEN 'null_text' END,
        CASE WHEN rating IS NULL THEN 'null_rating' END,
        CASE WHEN rating NOT BETWEEN 1 AND 5 THEN 'rating_range' END,
        CASE WHEN source IS NULL THEN 'null_source' END,
        CASE WHEN length(sentiment_label) > 20 THEN 'long_label' END,
        CASE WHEN length(identified_theme) > 128 THEN 'long_theme' END,
        CASE WHEN length(source) > 64 THEN 'long_source' END
    ]) AS rule
    FROM (SELECT *, count(*) OVER (PARTITION BY review_id) AS copies FROM stored_reviews)
    LEFT JOIN stored_banks USING (bank_id)
)
WHERE rule IS NOT NULL
GROUP BY review_id, rule
