WITH stored AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no, review_text AS review FROM stored_reviews
)
SELECT review_id, bank_id, review_text, rating, review_date,
    coalesce(stored.sentiment_label, lexicon.sentiment_label) AS sentiment_label,
    if(stored.sentiment_label IS NULL, lexicon.sentiment_score, stored.sentiment_score)
        AS sentiment_score,
    if({{is_blank stored.identified_theme}}, themes.identified_theme, stored.identified_theme)
        AS identified_theme,
    source
FROM stored
JOIN {{lexicon_scores stored}} AS lexicon USING (row_no)
JOIN {{best_themes stored}} AS themes USING (row_no)
