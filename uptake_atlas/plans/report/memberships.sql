-- uses: staged_exports
SELECT DISTINCT name, project_name FROM staged_exports
