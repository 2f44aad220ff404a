SELECT row_number() OVER () AS doc, bank AS grp, review_text AS text, *
FROM scored_reviews
WHERE bank IS NOT NULL
