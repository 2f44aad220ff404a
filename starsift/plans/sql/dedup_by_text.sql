SELECT row_no, review, bank, count(*) OVER same AS copies,
    count(DISTINCT review_id) OVER same AS distinct_ids
FROM raw_reviews
WHERE NOT {{is_blank review}}
WINDOW same AS (PARTITION BY bank, lower({{trimmed review}}))
QUALIFY row_no = min(row_no) OVER same
