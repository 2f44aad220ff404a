trim(regexp_replace(
    regexp_replace(lower(coalesce($1, '')), '(http|www\.)[^\t-\r\x85\p{Z}]+', '', 'g'),
    '[^a-z0-9'']+', ' ', 'g'
))
