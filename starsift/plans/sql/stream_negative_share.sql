SELECT bank, month, count(*) AS review_count,
    count(*) FILTER (lower(sentiment_label) = 'negative') / count(*) AS negative_share
FROM (SELECT DISTINCT *, {{utc_month date_text}} AS month FROM scored_reviews)
WHERE bank IS NOT NULL AND month IS NOT NULL
GROUP BY bank, month
