WITH cleaned AS MATERIALIZED {{clean_reviews}}, verdicts AS {{lexicon_scores cleaned}}
SELECT * FROM {{analysed_rows}}
