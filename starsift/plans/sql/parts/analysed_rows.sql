-- The rows of cleaned with the labels of verdicts, their lexicon score and their theme.
SELECT row_number() OVER (ORDER BY row_no) AS review_id, review AS review_text,
    verdicts.sentiment_label, verdicts.sentiment_score, identified_theme, bank, rating, date,
    lexicon.compound
FROM cleaned
JOIN verdicts USING (row_no)
JOIN {{lexicon_scores cleaned}} AS lexicon USING (row_no)
JOIN {{best_themes cleaned}} USING (row_no)
