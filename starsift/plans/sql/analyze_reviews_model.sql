WITH cleaned AS MATERIALIZED {{clean_reviews}}, verdicts AS {{model_scores cleaned}}
SELECT * FROM {{analysed_rows}}
