SELECT * REPLACE (
    if(length(sentiment_label) > 20, NULL, sentiment_label) AS sentiment_label,
    if(length(identified_theme) > 128, NULL, identified_theme) AS identified_theme,
    coalesce(source[:64], 'Google Play') AS source
)
FROM stored_reviews
SEMI JOIN (SELECT bank_id FROM stored_banks UNION SELECT bank_id FROM bank_apps) USING (bank_id)
WHERE review_text IS NOT NULL AND rating IN (1, 2, 3, 4, 5)
