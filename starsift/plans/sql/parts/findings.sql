WITH evidence AS (
    SELECT bank, if(segment = 'positive', 'driver', 'pain') AS kind,
        list(term ORDER BY rank) AS terms
    FROM {{segment_keywords}}
    WHERE rank <= 6
    GROUP BY ALL
), themes AS (
    SELECT *, segment AS kind, [100 * review_count, total] AS fraction FROM {{segment_themes}}
)
SELECT bank, kind, rank, theme, review_count, total, review_count / total AS share,
    {{half_even fraction}} AS percent,
    theme || if(
        kind = 'driver',
        ' (visible in satisfied / high-rating segment)',
        ' (concentrated in negative / low-rating segment)'
    ) AS label,
    coalesce(terms, []) AS keywords
FROM themes LEFT JOIN evidence USING (bank, kind)
WHERE rank <= 2
