-- uses: count_projects
SELECT row_number() OVER (ORDER BY project_count DESC, name) - 1 AS position, name, project_count FROM count_projects
