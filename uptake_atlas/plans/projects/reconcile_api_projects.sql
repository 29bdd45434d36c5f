-- uses: winning_records
SELECT lower(trim(project_name, ' ')) AS project_key, min(id) AS project_id, count(id) AS api_projects,
       count(*) - count(id) AS export_rows,
       CASE WHEN export_rows = 0 THEN 'api_only' WHEN api_projects = 0 THEN 'export_only' ELSE 'both' END AS status
FROM (
    SELECT project_name, project_id AS id FROM winning_records WHERE entity = 'Project'
    UNION ALL SELECT project_name, NULL FROM portfolio_exports
)
WHERE project_key <> ''
GROUP BY 1
