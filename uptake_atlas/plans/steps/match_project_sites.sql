-- uses: project_view
SELECT project, project_name, count(*) AS markers FROM project_view GROUP BY ALL
