WITH counts AS (
    SELECT bank, identified_theme AS theme, count(*) AS complaints
    FROM scored_reviews
    WHERE bank IS NOT NULL AND NOT {{is_blank identified_theme}} AND {{is_complaint}}
    GROUP BY ALL
), shares AS (
    SELECT *, complaints / sum(complaints) OVER (PARTITION BY bank) AS share, (
        SELECT sum(if(other.theme = own.theme, other.complaints, 0)) / sum(other.complaints)
        FROM counts AS other
        WHERE other.bank <> own.bank
    ) AS others_share
    FROM counts AS own
)
SELECT *, share / nullif(others_share, 0) AS lift FROM shares
