WITH negative AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, date_trunc('month', {{utc_day date_text}}) AS grp,
        review_text AS text
    FROM scored_reviews
    WHERE lower(sentiment_label) = 'negative'
), sizes AS (
    SELECT grp, count(*) AS size FROM negative GROUP BY grp
), counts AS (
    SELECT grp, term, count(DISTINCT doc) AS n FROM {{term_occurrences negative}} GROUP BY ALL
), compared AS (
    SELECT now.grp, now.term, now.n / sizes.size AS share,
        coalesce(earlier.n, 0) / last_month.size AS previous_share,
        now.n * last_month.size - coalesce(earlier.n, 0) * sizes.size AS growth
    FROM counts AS now
    JOIN sizes ON sizes.grp = now.grp
    JOIN sizes AS last_month ON last_month.grp = now.grp - INTERVAL 1 MONTH
    LEFT JOIN counts AS earlier ON earlier.grp = last_month.grp AND earlier.term = now.term
    WHERE now.n >= 2
)
SELECT strftime(grp, '%Y-%m') AS month, term,
    (row_number() OVER (PARTITION BY grp ORDER BY growth DESC, term))::INTEGER AS rank,
    share, previous_share
FROM compared
WHERE growth > 0
QUALIFY rank <= 10
