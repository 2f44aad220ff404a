SELECT bank, count(*) AS review_count,
    count(*) FILTER (regexp_matches(lower(review_text), 'slow|loading|transfer')) AS mentions,
    100 * mentions / review_count AS pct_mentions
FROM scored_reviews
WHERE bank IS NOT NULL
GROUP BY bank
