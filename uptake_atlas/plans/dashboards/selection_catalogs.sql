-- uses: selectable_values
SELECT kind AS catalog, row_number() OVER (PARTITION BY kind ORDER BY value) - 1 AS position, value
FROM selectable_values
