-- The TF-IDF matrix of corpus (doc, grp, text).
WITH vocabulary AS MATERIALIZED (
    SELECT grp, term, idf FROM {{corpus_stats}} WHERE in_vocabulary
), found AS MATERIALIZED (
    SELECT doc, grp, term, count(*) AS occurrences FROM {{term_occurrences corpus}} GROUP BY ALL
), products AS (
    SELECT *, occurrences * idf AS product FROM found JOIN vocabulary USING (grp, term)
)
SELECT doc, grp, term, occurrences,
    product / sqrt(sum(product * product) OVER (PARTITION BY doc)) AS weight
FROM products
