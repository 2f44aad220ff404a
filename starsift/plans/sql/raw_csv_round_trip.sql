SELECT row_no, nullif(review, '') AS review, nullif(rating, '') AS rating,
    nullif(date_text, '') AS date_text, nullif(bank, '') AS bank, nullif(app_name, '') AS app_name,
    nullif(source, '') AS source, nullif(review_id, '') AS review_id
FROM raw_reviews
