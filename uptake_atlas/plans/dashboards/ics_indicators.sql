-- uses: ics_summary
WITH names AS (SELECT DISTINCT name FROM ics_summary), digits AS (
    SELECT own.name, string_agg((own.name = other.name)::INTEGER::VARCHAR, ',' ORDER BY other.name) AS indicators
    FROM names own, names other
    GROUP BY own.name
)
SELECT name, project_count, indicators FROM ics_summary JOIN digits USING (name)
