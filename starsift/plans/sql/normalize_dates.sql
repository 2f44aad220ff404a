SELECT row_no, {{utc_day date_text}}::VARCHAR AS date, {{utc_month date_text}} AS month
FROM raw_reviews
