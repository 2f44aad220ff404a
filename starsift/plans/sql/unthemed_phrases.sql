WITH low AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, review_text AS review, bank
    FROM scored_reviews
    WHERE rating <= 2
), missed AS (
    SELECT row_no AS doc, bank AS grp, review AS text
    FROM low ANTI JOIN {{keyword_hits low}} USING (row_no)
)
SELECT term AS phrase,
    (row_number() OVER (ORDER BY count(DISTINCT doc) DESC, term))::INTEGER AS rank,
    count(DISTINCT doc) AS review_count, count(DISTINCT grp) AS bank_count
FROM {{term_occurrences missed}}
WHERE contains(term, ' ')
GROUP BY term
QUALIFY rank <= 100
