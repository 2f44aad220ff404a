WITH grouped AS (SELECT *, bank AS grp FROM scored_reviews)
SELECT grp AS bank, * EXCLUDE (grp) FROM {{headlines grouped}}
