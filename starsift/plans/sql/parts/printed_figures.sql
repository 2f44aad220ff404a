-- Each bank's mean rating and label shares as the report prints them.
WITH fractions AS (
    SELECT bank, greatest(count(sentiment_label), 1) AS labelled,
        [100 * sum(rating), count(rating)] AS cents,
        [100 * count(*) FILTER (sentiment_label = 'positive'), labelled] AS good,
        [100 * count(*) FILTER (sentiment_label = 'neutral'), labelled] AS middling,
        [100 * count(*) FILTER (sentiment_label = 'negative'), labelled] AS bad
    FROM scored_reviews
    GROUP BY bank
)
SELECT bank, n, top_theme, coalesce(printf('%.2f', {{half_even cents}} / 100), 'nan') AS mean,
    {{half_even good}} AS positive, {{half_even middling}} AS neutral, {{half_even bad}} AS negative
FROM fractions JOIN {{cross_bank_summary}} USING (bank)
