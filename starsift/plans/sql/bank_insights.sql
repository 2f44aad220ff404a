WITH listed AS (
    SELECT bank,
        list(finding ORDER BY finding.rank) FILTER (kind = 'driver') AS drivers,
        list(finding ORDER BY finding.rank) FILTER (kind = 'pain') AS pains
    FROM (
        SELECT *, struct_pack(rank, theme, review_count, total, share, label, keywords) AS finding
        FROM {{findings}}
    )
    GROUP BY bank
), terms AS (
    SELECT bank,
        list(term ORDER BY rank) FILTER (segment = 'positive') AS positive,
        list(term ORDER BY rank) FILTER (segment = 'negative') AS negative
    FROM {{segment_keywords}}
    GROUP BY bank
)
SELECT profile.*, coalesce(drivers, []) AS drivers, coalesce(pains, []) AS pains,
    coalesce(positive, []) AS positive_keywords, coalesce(negative, []) AS negative_keywords
FROM {{bank_profile}} AS profile LEFT JOIN listed USING (bank) LEFT JOIN terms USING (bank)
