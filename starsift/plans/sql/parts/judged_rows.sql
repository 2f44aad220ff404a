-- Each row of to_clean (raw rows with an id_group) and the cleaning rule that drops it, if any.
WITH checked AS (
    SELECT *, {{whole_stars rating}} AS stars, {{utc_day date_text}} AS day,
        CASE
            WHEN {{is_blank review}} THEN 'missing_review'
            WHEN rating IS NULL THEN 'missing_rating'
            WHEN stars IS NULL THEN 'invalid_rating'
        END AS flaw
    FROM to_clean
), by_id AS (
    SELECT *, min(row_no) OVER (PARTITION BY flaw, id_group) AS id_first FROM checked
), by_text AS (
    SELECT *, min(row_no) OVER (
        PARTITION BY flaw, id_first = row_no, bank, lower({{trimmed review}})
    ) AS text_first
    FROM by_id
)
SELECT *, coalesce(flaw, CASE
    WHEN id_first < row_no THEN 'duplicate_id'
    WHEN text_first < row_no THEN 'duplicate_text'
    WHEN day IS NULL THEN 'invalid_date'
END) AS reason
FROM by_text
