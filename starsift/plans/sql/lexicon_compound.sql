SELECT row_no, compound FROM {{lexicon_scores raw_reviews}}
