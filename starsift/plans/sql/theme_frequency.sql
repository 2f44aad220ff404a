SELECT bank, identified_theme AS theme,
    (row_number() OVER (PARTITION BY bank ORDER BY count(*) DESC, min(review_id)))::INTEGER AS rank,
    count(*) AS review_count
FROM scored_reviews
WHERE bank IS NOT NULL AND NOT {{is_blank identified_theme}}
GROUP BY bank, identified_theme
QUALIFY rank <= 8
