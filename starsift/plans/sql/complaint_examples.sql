WITH texts AS (
    SELECT bank, identified_theme AS theme, review_text, review_id,
        CASE WHEN NOT isnan(sentiment_score) THEN sentiment_score END AS score
    FROM scored_reviews
    WHERE bank IS NOT NULL AND lower(sentiment_label) = 'negative'
        AND NOT {{is_blank identified_theme}} AND NOT {{is_blank review_text}}
    QUALIFY row_number() OVER (
        PARTITION BY bank, theme, review_text ORDER BY score DESC NULLS LAST, review_id
    ) = 1
)
SELECT bank, theme,
    (row_number() OVER (
        PARTITION BY bank, theme ORDER BY score DESC NULLS LAST, review_id
    ))::INTEGER AS rank,
    review_id, review_text, score AS sentiment_score
FROM texts
QUALIFY rank <= 3
