WITH grouped AS (
    SELECT *, {'bank': bank, 'start': date_trunc('month', {{utc_day date_text}})} AS grp
    FROM scored_reviews
), monthly AS {{headlines grouped}}
SELECT now.grp.bank AS bank, strftime(now.grp.start, '%Y-%m') AS month, now.n, now.avg_rating,
    now.pct_positive, now.pct_negative, now.top_theme,
    now.avg_rating - earlier.avg_rating AS rating_change
FROM monthly AS now
LEFT JOIN monthly AS earlier
    ON earlier.grp.bank = now.grp.bank AND earlier.grp.start = now.grp.start - INTERVAL 1 MONTH
WHERE now.grp.start IS NOT NULL
