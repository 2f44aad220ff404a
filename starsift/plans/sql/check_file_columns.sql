WITH headers AS (
    SELECT *, regexp_extract("content", '^\x{feff}?(?:\r?\n)*((?:"[^"]*"|[^"\n])*)', 1) AS line
    FROM review_files
), named AS (
    SELECT file_id, file_kind,
        list_transform(
            regexp_extract_all(regexp_replace(line, '\r$', ''), '(?:"[^"]*"|[^",])+'),
            lambda field: regexp_replace(field, '^"(.*)"$', '\1')
        ) AS names,
        CASE file_kind
            WHEN 'raw' THEN ['bank', 'date', 'rating', 'review']
            WHEN 'clean' THEN ['bank', 'date', 'rating', 'review', 'source']
            WHEN 'analysis' THEN ['bank', 'date', 'rating', 'review_id', 'review_text']
            ELSE []
        END AS required
    FROM headers
)
SELECT file_id, file_kind,
    list_filter(required, lambda name: NOT list_contains(names, name)) AS missing,
    len(required) > 0 AND len(missing) = 0 AS accepted
FROM named
