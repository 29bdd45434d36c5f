SELECT min(row_seq) AS row_seq, * EXCLUDE (row_seq) FROM portfolio_exports GROUP BY ALL
