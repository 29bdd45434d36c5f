-- uses: prepared_report
SELECT portfolio, project
FROM (SELECT DISTINCT portfolio FROM prepared_report)
JOIN (SELECT DISTINCT project_name AS project FROM prepared_report) ON starts_with(project, portfolio)
