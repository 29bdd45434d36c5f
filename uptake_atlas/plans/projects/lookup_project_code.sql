-- uses: join_project_entities
SELECT project_id, project_code, project_name_prj AS project_name, note
FROM join_project_entities
WHERE project_code = 'PR000098'
