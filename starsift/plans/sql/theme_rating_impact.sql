WITH rated AS (SELECT * FROM scored_reviews WHERE rating BETWEEN 1 AND 5), banks AS (
    SELECT bank, count(*) AS reviews, sum(rating) AS stars FROM rated GROUP BY bank
)
SELECT bank, identified_theme AS theme, count(*) AS complaints, stars / reviews AS avg_rating,
    (stars - sum(rating)) / nullif(reviews - count(*), 0) - stars / reviews AS stars_lost
FROM rated JOIN banks USING (bank)
WHERE {{is_complaint}} AND NOT {{is_blank identified_theme}}
GROUP BY bank, identified_theme, stars, reviews
