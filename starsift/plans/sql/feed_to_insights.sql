WITH collected AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY run_id, bank_id, collect_no) AS row_no, review,
        rating::VARCHAR AS rating, date AS date_text, bank, source, review_id
    FROM {{collect_reviews}} JOIN bank_apps USING (bank)
), to_clean AS {{with_id_groups collected}},
cleaned AS MATERIALIZED {{surviving_rows}},
verdicts AS {{lexicon_scores cleaned}},
loaded AS MATERIALIZED (
    SELECT *, bank AS grp FROM {{analysed_rows}} WHERE length(identified_theme) <= 128
)
SELECT grp AS bank, * EXCLUDE (grp) FROM {{headlines loaded}}
