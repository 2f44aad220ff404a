SELECT row_no, {{whole_stars rating}} AS stars,
    CASE WHEN stars >= 4 THEN 'positive' WHEN stars <= 2 THEN 'negative' ELSE 'neutral' END
        AS star_label
FROM raw_reviews
