SELECT bank, keyword, count(*) AS complaints, count(DISTINCT strftime(day, '%Y-%m')) AS months,
    min(day) AS first_date, max(day) AS last_date
FROM (
    SELECT *, {{utc_day date_text}} AS day, unnest(['login', 'otp', 'password']) AS keyword
    FROM scored_reviews
)
WHERE bank IS NOT NULL AND identified_theme = 'Account Access Issues' AND {{is_complaint}}
    AND contains(lower(review_text), keyword)
GROUP BY bank, keyword
