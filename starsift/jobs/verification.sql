-- Checks of the review store, to run after a load.
-- Reviews are summed before they meet the banks, so that one large bank burdens no single task.

SELECT count(*) AS total_reviews FROM reviews;

SELECT bank_id, bank_name, coalesce(review_count, 0) AS review_count
FROM banks
LEFT JOIN (SELECT bank_id, count(*) AS review_count FROM reviews GROUP BY bank_id) USING (bank_id)
ORDER BY bank_id;

SELECT bank_id, bank_name, double(round(mean, 3)) AS avg_rating
FROM banks
LEFT JOIN (
    SELECT bank_id, avg(cast(rating AS decimal(25, 16))) AS mean FROM reviews GROUP BY bank_id
) USING (bank_id)
ORDER BY bank_id;

SELECT
    count_if(review_text IS NULL OR trim(review_text) = '') AS empty_review_text,
    count_if(rating IS NULL) AS null_rating,
    count_if(review_date IS NULL) AS null_review_date,
    count_if(sentiment_label IS NULL) AS null_sentiment,
    count_if(identified_theme IS NULL OR trim(identified_theme) = '') AS empty_theme,
    count_if(source IS NULL OR trim(source) = '') AS empty_source
FROM reviews;
