WITH taken AS (
    SELECT bank, item.review_id AS feed_id, source,
        {'review': review, 'rating': rating, 'day': {{utc_day item.date}}} AS version,
        row_number() OVER (ORDER BY run_id, fetched_at, item_no) AS turn,
        run_id = (SELECT max(run_id) FROM feed_items) AS is_newest
    FROM {{normalize_feed}} AS item JOIN feed_items USING (item_no)
    WHERE bank IS NOT NULL AND item.review_id IS NOT NULL
        AND review <> '' AND rating BETWEEN 1 AND 5
), versions AS (
    SELECT bank, feed_id, source, row_number() OVER (ORDER BY min(turn)) AS row_no,
        arg_max(version, turn) AS latest,
        arg_max(version, turn) FILTER (NOT is_newest) AS earlier,
        bool_or(is_newest) AS came_again
    FROM taken GROUP BY bank, feed_id, source
), stored AS MATERIALIZED (
    SELECT *, latest.review AS review, latest.rating AS rating FROM versions
)
SELECT row_no AS review_id, bank_id, feed_id, review AS review_text, rating::SMALLINT AS rating,
    latest.day AS review_date, sentiment_label, sentiment_score, identified_theme, source,
    CASE
        WHEN earlier IS NULL THEN 'inserted'
        WHEN NOT came_again THEN 'kept'
        WHEN earlier IS NOT DISTINCT FROM latest THEN 'unchanged'
        ELSE 'updated'
    END AS outcome
FROM stored
JOIN (SELECT bank, min(bank_id) AS bank_id FROM bank_apps GROUP BY bank) USING (bank)
JOIN {{lexicon_scores stored}} USING (row_no)
JOIN {{best_themes stored}} USING (row_no)
