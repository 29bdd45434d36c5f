SELECT file_name, replace(file_name, '.csv', '') AS portfolio, count(*) AS row_count FROM portfolio_exports GROUP BY ALL
