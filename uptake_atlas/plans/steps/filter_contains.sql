-- uses: prepared_report
SELECT * FROM prepared_report WHERE contains(project_name, 'Safer Care - Steady Steps')
