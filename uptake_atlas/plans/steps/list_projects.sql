-- uses: match_org_reports, prepared_report
SELECT m.name, replace(string_agg(project_name, '<br>' ORDER BY portfolio, row_seq), chr(10), '<br>') AS projects
FROM match_org_reports m JOIN prepared_report r ON r.name = m.report_name
WHERE project_name IS NOT NULL
GROUP BY m.name
