-- The rows of $1; if no usable row has an id, each is a group of its own.
SELECT *, CASE
    WHEN count(review_id) FILTER (
        NOT {{is_blank review}} AND {{whole_stars rating}} IS NOT NULL
    ) OVER () > 0 THEN review_id
    ELSE row_no::VARCHAR
END AS id_group
FROM $1
