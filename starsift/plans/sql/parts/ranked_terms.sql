-- The vocabulary of each group in corpus (doc, grp, text), by summed weight.
WITH scores AS MATERIALIZED (
    SELECT grp, term, sum(weight) AS score, count(*) AS doc_freq
    FROM {{corpus_weights}}
    GROUP BY grp, term
)
SELECT grp, term, score, doc_freq,
    (row_number() OVER (PARTITION BY grp ORDER BY clearly_better, term))::INTEGER AS rank
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY grp ORDER BY -ln(score) RANGE BETWEEN UNBOUNDED PRECEDING AND 1e-9 PRECEDING
    ) AS clearly_better
    FROM scores
)
