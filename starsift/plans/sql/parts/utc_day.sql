list_transform(
    [regexp_extract(
        {{trimmed $1}},
        '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:\.\d+)?'
            || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$',
        ['day', 'clock', 'sign', 'hours', 'minutes']
    )],
    lambda p: CASE WHEN p.day >= '0001' THEN (
        try_cast(p.day AS DATE) + coalesce(try_cast(p.clock AS TIME), TIME '00:00:00')
        - to_hours(coalesce(try_cast(nullif(p.sign || p.hours, '') AS INTEGER), 0))
        - to_minutes(coalesce(try_cast(nullif(p.sign || p.minutes, '') AS INTEGER), 0))
    )::DATE END
)[1]
