SELECT row_no, bank, sentiment_label, sentiment_score, identified_theme, compound
FROM raw_reviews
JOIN {{lexicon_scores raw_reviews}} USING (row_no)
JOIN {{assign_theme}} USING (row_no)
