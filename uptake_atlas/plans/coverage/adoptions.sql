-- uses: staged_exports
SELECT DISTINCT name, project_name FROM staged_exports WHERE stage_number BETWEEN 5 AND 7
