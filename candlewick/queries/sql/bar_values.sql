-- One row per clean bar and numeric column.
SELECT ticker, column_name, value, price AS adj_close
FROM (SELECT * REPLACE (volume::DOUBLE AS volume), adj_close AS price FROM ${clean_bars})
UNPIVOT (value FOR column_name IN (open, high, low, close, adj_close, volume))
