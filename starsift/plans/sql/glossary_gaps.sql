WITH words AS (
    SELECT row_no, unnest(regexp_extract_all(lower(review), '[\p{L}\p{M}]+')) AS word
    FROM raw_reviews
), judged AS (
    SELECT DISTINCT row_no, word, english,
        2 * count(english) OVER review > count(*) OVER review AS is_local
    FROM words LEFT JOIN glossary ON token = word
    WINDOW review AS (PARTITION BY row_no)
)
SELECT word, count(*) FILTER (is_local) AS local_reviews, count(*) AS review_count
FROM judged
WHERE english IS NULL
GROUP BY word
HAVING 2 * local_reviews > review_count
