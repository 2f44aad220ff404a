-- The headline figures of each grp in $1, a table of scored reviews.
WITH leaders AS (
    SELECT grp, identified_theme AS top_theme
    FROM $1
    WHERE identified_theme IS NOT NULL
    GROUP BY grp, identified_theme
    QUALIFY row_number() OVER (PARTITION BY grp ORDER BY count(*) DESC, min(review_id)) = 1
)
SELECT grp, count(*) AS n, avg(rating) AS avg_rating,
    coalesce(avg((sentiment_label = 'positive')::INTEGER), 0) AS pct_positive,
    coalesce(avg((sentiment_label = 'neutral')::INTEGER), 0) AS pct_neutral,
    coalesce(avg((sentiment_label = 'negative')::INTEGER), 0) AS pct_negative,
    any_value(top_theme) AS top_theme
FROM $1 LEFT JOIN leaders USING (grp)
WHERE bank IS NOT NULL
GROUP BY grp
