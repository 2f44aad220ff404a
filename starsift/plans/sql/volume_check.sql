WITH per_bank AS (
    SELECT bank, coalesce(raw.n, 0) AS raw_count, coalesce(clean.n, 0) AS clean_count
    FROM bank_apps
    LEFT JOIN (SELECT bank, count(*) AS n FROM raw_reviews GROUP BY bank) AS raw USING (bank)
    LEFT JOIN (SELECT bank, count(*) AS n FROM {{clean_reviews}} GROUP BY bank) AS clean
        USING (bank)
)
SELECT 'bank' AS level, *, clean_count >= 400 AS meets_minimum FROM per_bank
UNION ALL
SELECT 'total', 'ALL', sum(raw_count)::BIGINT, sum(clean_count)::BIGINT,
    sum(clean_count) >= 400 * count(*)
FROM per_bank
