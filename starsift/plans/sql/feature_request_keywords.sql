WITH corpus AS MATERIALIZED (
    SELECT * FROM {{bank_corpus}} WHERE identified_theme = 'Feature Requests'
)
SELECT grp AS bank, term, rank, score, doc_freq AS requests,
    count(*) OVER (PARTITION BY term) AS banks_asking
FROM {{ranked_terms}}
WHERE rank <= 20
