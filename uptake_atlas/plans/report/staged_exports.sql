SELECT row_seq, replace(file_name, '.csv', '') AS portfolio, replace(name, 'STP: ', 'ICS: ') AS name, project_name,
       coalesce(try_cast(regexp_extract(stage, '[0-9]+') AS INTEGER), 0) AS stage_number
FROM portfolio_exports
WHERE name IS NOT NULL AND project_name IS NOT NULL
