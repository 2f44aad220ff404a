-- The term statistics of each group in corpus (doc, grp, text).
WITH sizes AS (
    SELECT grp, count(*) AS n_docs FROM corpus WHERE {{normalized_text text}} <> '' GROUP BY grp
), counts AS (
    SELECT grp, term, n_docs, count(DISTINCT doc) AS doc_freq, count(*) AS term_freq,
        doc_freq >= 2 AND doc_freq <= 0.85 * n_docs AS eligible
    FROM {{term_occurrences corpus}} JOIN sizes USING (grp)
    GROUP BY grp, term, n_docs
)
SELECT grp, term, n_docs, doc_freq, term_freq, ln((1 + n_docs) / (1 + doc_freq)) + 1 AS idf,
    eligible AND row_number() OVER (
        PARTITION BY grp, eligible ORDER BY term_freq DESC, term
    ) <= 500 AS in_vocabulary
FROM counts
