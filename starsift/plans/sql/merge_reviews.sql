WITH incoming AS MATERIALIZED {{load_scored_reviews}}, versions AS (
    SELECT review_id, list(stored_reviews) AS stored FROM stored_reviews GROUP BY review_id
)
SELECT incoming.*, CASE
    WHEN stored IS NULL THEN 'inserted'
    WHEN stored IS NOT DISTINCT FROM [incoming] THEN 'unchanged'
    ELSE 'updated'
END AS outcome
FROM incoming LEFT JOIN versions USING (review_id)
UNION ALL
SELECT *, 'kept' FROM stored_reviews ANTI JOIN incoming USING (review_id)
