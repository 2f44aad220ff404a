WITH corpus AS MATERIALIZED {{bank_corpus}}
SELECT grp AS bank, * EXCLUDE (grp) FROM {{corpus_stats}}
