WITH corpus AS MATERIALIZED {{bank_corpus}}
SELECT grp AS bank, term, rank, score FROM {{ranked_terms}} WHERE rank <= 20
