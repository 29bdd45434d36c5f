-- uses: api_records
SELECT response_id, record_no, context, project_id, project_code, project_name FROM api_records WHERE entity = 'Project'
