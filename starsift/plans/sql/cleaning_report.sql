WITH to_clean AS {{with_id_groups raw_reviews}}, counts AS (
    SELECT count(*) AS initial_count,
        count(*) FILTER (reason = 'missing_review') AS dropped_missing_review,
        count(*) FILTER (rating IS NULL) AS dropped_missing_rating,
        count(*) FILTER (reason = 'invalid_rating') AS dropped_invalid_rating,
        count(*) FILTER (reason LIKE 'duplicate%') AS duplicates_removed,
        count(*) FILTER (reason = 'invalid_date') AS dropped_invalid_date,
        count(*) FILTER (reason IS NULL) AS final_count,
        [10000 * count(reason), greatest(count(*), 1)] AS lost
    FROM {{judged_rows}}
)
SELECT * EXCLUDE (lost), {{half_even lost}} / 100 AS missing_pct FROM counts
