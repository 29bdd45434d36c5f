-- uses: prepared_report
SELECT kind, value, count(*) AS row_count
FROM (
    SELECT 'organisation' AS kind, name AS value FROM prepared_report
    UNION ALL SELECT 'project', project_name FROM prepared_report
    UNION ALL SELECT 'portfolio', portfolio FROM prepared_report
)
WHERE value IS NOT NULL
GROUP BY ALL
