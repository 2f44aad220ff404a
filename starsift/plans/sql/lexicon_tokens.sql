SELECT * FROM {{word_worths raw_reviews}}
