SELECT * FROM {{best_themes raw_reviews}}
