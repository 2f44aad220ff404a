SELECT row_no, review, stars AS rating, day::VARCHAR AS date, bank,
    coalesce(source, 'Google Play') AS source
FROM {{judged_rows}}
WHERE reason IS NULL
