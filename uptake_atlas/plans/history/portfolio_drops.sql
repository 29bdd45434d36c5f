-- uses: observations
SELECT *, row_number() OVER in_time AS drop_no, lead(exported_at) OVER in_time AS next_drop
FROM (SELECT DISTINCT portfolio, exported_at FROM observations)
WINDOW in_time AS (PARTITION BY portfolio ORDER BY exported_at)
