WITH boxes AS (
    SELECT bank, quantile_cont(rating, 0.25) AS q1, quantile_cont(rating, 0.5) AS median,
        quantile_cont(rating, 0.75) AS q3
    FROM scored_reviews
    WHERE rating IS NOT NULL
    GROUP BY bank
), whiskers AS (
    SELECT bank, q1, median, q3,
        least(q1, min(rating) FILTER (rating >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
        greatest(q3, max(rating) FILTER (rating <= q3 + 1.5 * (q3 - q1))) AS whisker_high
    FROM scored_reviews JOIN boxes USING (bank)
    GROUP BY bank, q1, median, q3
)
SELECT bank, count(rating) AS n, whisker_low, q1, median, q3, whisker_high,
    count(*) FILTER (rating NOT BETWEEN whisker_low AND whisker_high) AS outliers,
    [
        count(*) FILTER (rating = 1), count(*) FILTER (rating = 2), count(*) FILTER (rating = 3),
        count(*) FILTER (rating = 4), count(*) FILTER (rating = 5)
    ] AS star_counts
FROM scored_reviews JOIN whiskers USING (bank)
GROUP BY bank, whisker_low, q1, median, q3, whisker_high
