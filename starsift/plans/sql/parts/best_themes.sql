-- The theme of each review in $1 (row_no, review).
SELECT row_no, coalesce(theme, 'General Feedback') AS identified_theme,
    coalesce(hits, 0)::INTEGER AS score
FROM $1 LEFT JOIN (
    SELECT row_no, theme, count(*) AS hits
    FROM {{keyword_hits $1}}
    GROUP BY row_no, theme, theme_order
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY hits DESC, theme_order) = 1
) USING (row_no)
