SELECT bank, count(*) FILTER (NOT isnan(sentiment_score)) AS review_count,
    avg(sentiment_score) FILTER (NOT isnan(sentiment_score)) AS mean_confidence,
    avg(CASE sentiment_label
        WHEN 'positive' THEN 1 WHEN 'neutral' THEN 0 WHEN 'negative' THEN -1
    END) AS mean_sentiment_numeric,
    100 * count(*) FILTER (sentiment_label = 'positive') / count(*) AS pct_positive,
    100 * count(*) FILTER (sentiment_label = 'negative') / count(*) AS pct_negative
FROM scored_reviews
WHERE bank IS NOT NULL
GROUP BY bank
