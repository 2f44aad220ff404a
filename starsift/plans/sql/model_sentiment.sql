SELECT * FROM {{model_scores raw_reviews}}
