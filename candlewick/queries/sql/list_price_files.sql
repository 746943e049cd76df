SELECT path, ticker, size_bytes, count(*) OVER () AS n_files FROM ${price_file_lines}
