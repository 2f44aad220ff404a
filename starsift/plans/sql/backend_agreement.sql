WITH pairs AS (
    SELECT bank,
        list_position(['negative', 'neutral', 'positive'], lower(sentiment_label)) - 2 AS model,
        CASE WHEN compound >= 0.05 THEN 1 WHEN compound <= -0.05 THEN -1 ELSE 0 END AS lexicon
    FROM scored_reviews
    WHERE bank IS NOT NULL AND NOT isnan(compound)
        AND lower(sentiment_label) IN ('positive', 'neutral', 'negative')
), figures AS (
    SELECT bank, count(*) AS compared, avg((model = lexicon)::INTEGER) AS agreement,
        count(*) FILTER (model * lexicon = -1) AS opposite,
        avg((model = 1)::INTEGER) * avg((lexicon = 1)::INTEGER)
            + avg((model = 0)::INTEGER) * avg((lexicon = 0)::INTEGER)
            + avg((model = -1)::INTEGER) * avg((lexicon = -1)::INTEGER) AS chance,
        (agreement - chance) / nullif(1 - chance, 0) AS gain
    FROM pairs
    GROUP BY bank
)
SELECT bank, compared, agreement, opposite, if(abs(gain) <= 1e-12, 0, gain) AS kappa FROM figures
