-- The lexicon's verdict on each review in $1 (row_no, review, rating).
WITH worths AS {{word_worths $1}} SELECT * FROM {{verdicts_of_worths $1}}
