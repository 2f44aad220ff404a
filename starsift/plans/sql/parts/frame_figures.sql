-- The figures of report_frame; its prose is not a matter for SQL.
WITH reviews AS (
    SELECT *, {{utc_day date_text}} AS day, count(*) OVER (PARTITION BY bank) AS of_bank
    FROM scored_reviews
    WHERE bank IS NOT NULL
)
SELECT count(*) AS review_count, count(DISTINCT bank) AS bank_count,
    count(DISTINCT bank) FILTER (of_bank < 400) AS small_banks,
    min(day) AS first_date, max(day) AS last_date,
    count(*) FILTER (rating IN (1, 5)) AS extreme_ratings,
    count(*) FILTER (
        length(regexp_replace(review_text, '\P{L}|[A-Za-z]', '', 'g'))
        > length(regexp_replace(review_text, '\P{L}', '', 'g')) / 2
    ) AS other_script
FROM reviews
