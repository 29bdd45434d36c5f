-- uses: refresh_changed_exports
SELECT replace(name, 'STP: ', 'ICS: ') AS name, count(*) AS project_count, count(DISTINCT file_name) AS files
FROM refresh_changed_exports
WHERE name IS NOT NULL
GROUP BY 1
