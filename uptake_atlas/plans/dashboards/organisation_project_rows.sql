-- uses: match_org_reports, prepared_report
SELECT m.name, row_number() OVER (PARTITION BY m.name ORDER BY portfolio, row_seq) - 1 AS position,
       project_name, report_name
FROM match_org_reports m JOIN prepared_report r ON r.name = m.report_name
WHERE project_name IS NOT NULL
