WITH to_clean AS (SELECT *, review_id AS id_group FROM raw_reviews)
SELECT * FROM {{surviving_rows}}
