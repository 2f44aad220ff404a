-- The theme keywords in each review of $1 (row_no, review).
WITH plain AS MATERIALIZED (SELECT row_no, {{normalized_text review}} AS text FROM $1)
SELECT * FROM plain JOIN {{theme_keywords}} ON contains(text, keyword)
