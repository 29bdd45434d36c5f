SELECT row_seq, replace(file_name, '.csv', '') AS portfolio, portfolio || ' - ' || project_name AS project_name
FROM portfolio_exports
