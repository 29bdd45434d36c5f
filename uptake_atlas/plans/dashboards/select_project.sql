-- uses: project_view
SELECT * FROM project_view WHERE project = 'Safer Care - Steady Steps'
