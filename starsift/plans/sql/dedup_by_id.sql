SELECT row_no, review_id, review, bank, count(*) OVER same AS copies,
    count(DISTINCT review) OVER same AS text_versions
FROM raw_reviews
WINDOW same AS (PARTITION BY review_id, CASE WHEN review_id IS NULL THEN row_no END)
QUALIFY row_no = min(row_no) OVER same
