WITH dated AS (SELECT *, {{utc_month date_text}} AS month FROM scored_reviews)
SELECT bank, month, count(*) AS review_count,
    count(*) FILTER (lower(sentiment_label) = 'negative') / count(*) AS negative_share
FROM dated
WHERE bank IS NOT NULL AND month IS NOT NULL AND (SELECT count(DISTINCT month) FROM dated) >= 2
GROUP BY bank, month
