WITH pains AS MATERIALIZED (SELECT * FROM {{findings}} WHERE kind = 'pain')
SELECT bank, rank, format(
    'Address {}: it accounts for ~{}% of low-rating / negative reviews for this bank (n={}). '
        || 'Prioritize UX and telemetry around: {}.',
    theme, "percent", review_count,
    if(len(keywords) = 0, 'review language', array_to_string(keywords[1:4], ', '))
) AS text
FROM pains
UNION ALL
SELECT bank, count(rank)::INTEGER + 1,
    'Instrument key flows (login, transfer, OTP) with funnel analytics and staged rollouts so '
        || 'regressions are caught before they dominate store reviews.'
FROM (SELECT DISTINCT bank FROM scored_reviews WHERE bank IS NOT NULL) LEFT JOIN pains USING (bank)
GROUP BY bank
HAVING count(rank) < 2
