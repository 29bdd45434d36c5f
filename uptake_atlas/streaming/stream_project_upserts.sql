-- uses: winning_records
SELECT project_id, project_code, project_name, fetched_at, first_fetched_at
FROM winning_records WHERE entity = 'Project'
