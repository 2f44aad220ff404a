CASE
    WHEN regexp_full_match({{trimmed $1}}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND try_cast({{trimmed $1}} AS DECIMAL(38, 30)) BETWEEN 1 AND 5
    THEN try_cast(trunc(try_cast({{trimmed $1}} AS DECIMAL(38, 30))) AS INTEGER)
END
