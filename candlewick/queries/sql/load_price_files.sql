WITH
    data_lines AS (
        SELECT
            ticker,
            string_split(lines[1], ',') AS names,
            string_split(unnest(lines[2:]), ',') AS fields
        FROM ${price_file_lines}
    ),
    aligned AS (
        SELECT
            ticker,
            fields[list_position(names, 'Date')] AS date,
            [
                try_cast(fields[list_position(names, name)] AS DOUBLE)
                FOR name IN ['Open', 'High', 'Low', 'Close', 'Adj Close', 'Volume']
            ] AS numbers
        FROM data_lines
    )
SELECT
    ticker, nullif(nullif(date, ''), 'null') AS date,
    finite[1] AS open, finite[2] AS high, finite[3] AS low, finite[4] AS close,
    finite[5] AS adj_close, finite[6] AS volume
FROM (SELECT *, [if(isfinite(number), number, NULL) FOR number IN numbers] AS finite FROM aligned)
