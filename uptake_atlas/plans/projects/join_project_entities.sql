-- uses: winning_records
SELECT project_id, p.project_code, p.project_name AS project_name_prj, e.project_name AS project_name_note, e.note,
       p.entity IS NOT NULL AS in_project, e.entity IS NOT NULL AS in_extended
FROM (FROM winning_records WHERE entity = 'Project') p
FULL JOIN (FROM winning_records WHERE entity = 'ProjectExtended') e USING (project_id)
