SELECT row_no, {{normalized_text review}} AS normalized FROM raw_reviews
