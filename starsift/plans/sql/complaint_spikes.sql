WITH daily AS (
    SELECT bank, {{utc_day date_text}} AS day, count(*) AS complaints
    FROM scored_reviews
    WHERE {{is_complaint}}
    GROUP BY ALL
), compared AS (
    SELECT *, (
        SELECT coalesce(sum(complaints), 0)
        FROM daily AS earlier
        WHERE earlier.bank = daily.bank AND daily.day - earlier.day BETWEEN 1 AND 28
    ) AS recent
    FROM daily
    WHERE bank IS NOT NULL AND day IS NOT NULL
)
SELECT bank, day, complaints, recent / 28 AS baseline,
    complaints >= 5 AND 28 * complaints >= 3 * recent AS spike
FROM compared
