SELECT stage, count(*) AS row_count, coalesce(try_cast(regexp_extract(stage, '[0-9]+') AS INTEGER), 0) AS stage_number
FROM portfolio_exports
GROUP BY stage
