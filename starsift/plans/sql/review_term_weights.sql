WITH corpus AS MATERIALIZED {{bank_corpus}}
SELECT review_id, term, grp AS bank, occurrences, weight
FROM {{corpus_weights}}
JOIN (SELECT review_id, min(doc) AS doc FROM corpus GROUP BY review_id) USING (doc)
