WITH reviews AS (
    SELECT *, strftime(review_date, '%Y-%m') AS month, lower(sentiment_label) AS label,
        CASE WHEN NOT {{is_blank identified_theme}} THEN identified_theme END AS theme
    FROM stored_reviews
)
SELECT
    coalesce(nullif(concat_ws(
        ',',
        CASE WHEN grouping(bank_id) = 0 THEN 'bank_id' END,
        CASE WHEN grouping(month) = 0 THEN 'month' END,
        CASE WHEN grouping(theme) = 0 THEN 'theme' END,
        CASE WHEN grouping(label) = 0 THEN 'label' END
    ), ''), 'total') AS grouped_by,
    bank_id, month, theme, label,
    count(*) AS review_count, count(DISTINCT review_id) AS distinct_reviews,
    count(*) FILTER (label = 'negative' OR rating <= 2) AS complaints, avg(rating) AS avg_rating
FROM reviews
GROUP BY CUBE (bank_id, month, theme, label)
HAVING count(*) > 0
