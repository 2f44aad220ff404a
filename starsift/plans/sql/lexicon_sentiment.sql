SELECT row_no, sentiment_label, sentiment_score, from_stars FROM {{lexicon_scores raw_reviews}}
