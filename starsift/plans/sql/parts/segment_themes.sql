WITH members AS (
    SELECT *, 'driver' AS segment FROM scored_reviews WHERE {{is_praise}}
    UNION ALL
    SELECT *, 'pain' FROM scored_reviews WHERE {{is_complaint}}
)
SELECT bank, segment, identified_theme AS theme,
    (row_number() OVER (
        PARTITION BY bank, segment ORDER BY count(*) DESC, min(review_id)
    ))::INTEGER AS rank,
    count(*) AS review_count,
    (sum(count(*)) OVER (PARTITION BY bank, segment))::BIGINT AS total
FROM members
WHERE bank IS NOT NULL AND NOT {{is_blank identified_theme}}
GROUP BY bank, segment, identified_theme
