SELECT bank, rating, count(*) FILTER (NOT isnan(sentiment_score)) AS review_count,
    avg(sentiment_score) FILTER (NOT isnan(sentiment_score)) AS mean_confidence,
    100 * count(*) FILTER (sentiment_label = 'positive') / count(*) AS pct_positive_label
FROM scored_reviews
WHERE bank IS NOT NULL AND rating IS NOT NULL
GROUP BY bank, rating
