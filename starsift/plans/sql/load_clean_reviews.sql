SELECT review_id, bank_id, review AS review_text, rating::SMALLINT AS rating,
    date::DATE AS review_date, NULL::VARCHAR AS sentiment_label, NULL::DOUBLE AS sentiment_score,
    NULL::VARCHAR AS identified_theme, source
FROM (SELECT *, row_number() OVER (ORDER BY row_no) AS review_id FROM {{clean_reviews}})
JOIN bank_apps USING (bank)
WHERE length(source) <= 64
