WITH counts AS (
    SELECT bank,
        CASE WHEN rating >= 4 THEN 'positive' WHEN rating <= 2 THEN 'negative' ELSE 'neutral' END
            AS star_label,
        lower(sentiment_label) AS text_label, count(*) AS review_count
    FROM scored_reviews
    WHERE bank IS NOT NULL AND rating BETWEEN 1 AND 5
        AND lower(sentiment_label) IN ('positive', 'neutral', 'negative')
    GROUP BY ALL
)
SELECT *, review_count / sum(review_count) OVER (PARTITION BY bank, star_label) AS share FROM counts
