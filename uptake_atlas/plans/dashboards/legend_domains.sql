-- uses: ics_summary, organisation_summary
WITH ticks AS (
    SELECT 'ics' AS legend, unnest(generate_series(0, least(coalesce(max(project_count), 0), 8))) AS tick
    FROM ics_summary
    UNION ALL
    SELECT 'organisation', unnest(generate_series(min(project_count), max(project_count))) FROM organisation_summary
), marks AS (
    SELECT 'ics' AS legend, least(project_count, 8) AS tick, name FROM ics_summary
    UNION ALL SELECT 'organisation', project_count, name FROM organisation_summary
)
SELECT legend, tick, count(name) AS row_count FROM ticks LEFT JOIN marks USING (legend, tick) GROUP BY ALL
