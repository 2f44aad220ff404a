SELECT DISTINCT review_id, bank_id, review_text, rating::SMALLINT AS rating,
    {{utc_day date_text}} AS review_date, sentiment_label,
    if(isnan(sentiment_score), NULL, sentiment_score) AS sentiment_score, identified_theme,
    'Google Play' AS source
FROM scored_reviews JOIN bank_apps USING (bank)
WHERE rating BETWEEN 1 AND 5 AND review_text IS NOT NULL
    AND coalesce(length(sentiment_label), 0) <= 20 AND coalesce(length(identified_theme), 0) <= 128
