-- An expression: the instant that the text in the column told names, or null.
CASE
    WHEN regexp_matches(told, '[T ]24:|^\d{8}24\d{4}$') THEN NULL
    WHEN regexp_full_match(told, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?Z?)?')
        THEN try_cast(told[:19] AS TIMESTAMP)
    WHEN regexp_full_match(told, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?[+-]\d\d:\d\d')
        THEN make_timestamp(epoch_us(try_cast(told[:19] || told[-6:] AS TIMESTAMPTZ)))
    WHEN regexp_full_match(told, '\d{10}') THEN make_timestamp(try_cast(told[:10] AS BIGINT) * 1000000)
    WHEN regexp_full_match(told, '\d{14}') THEN try_strptime(told, '%Y%m%d%H%M%S')
    WHEN regexp_full_match(told, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d') THEN try_strptime(told, '%d/%m/%Y %H:%M:%S')
    WHEN regexp_full_match(told, '[A-Za-z]{3}, \d\d [A-Z][a-z]{2} \d{4} \d\d:\d\d:\d\d GMT')
        THEN try_strptime(told[6:25], '%d %b %Y %H:%M:%S')
END
