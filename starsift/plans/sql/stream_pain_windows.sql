SELECT bank, identified_theme AS theme, day - days_in::INTEGER AS window_start,
    count(DISTINCT review_id) AS complaints
FROM (SELECT *, {{utc_day date_text}} AS day, unnest(range(7)) AS days_in FROM scored_reviews)
WHERE bank IS NOT NULL AND day IS NOT NULL AND NOT {{is_blank identified_theme}}
    AND {{is_complaint}}
GROUP BY ALL
