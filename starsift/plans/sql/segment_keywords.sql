WITH corpus AS MATERIALIZED (
    SELECT doc, [bank, lower(sentiment_label)] AS grp, text
    FROM {{bank_corpus}}
    WHERE lower(sentiment_label) IN ('positive', 'negative')
)
SELECT grp[1] AS bank, grp[2] AS segment, term, rank, score FROM {{ranked_terms}} WHERE rank <= 10
