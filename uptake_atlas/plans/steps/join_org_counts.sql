-- uses: count_projects
SELECT replace(name, 'STP: ', 'ICS: ') AS name, latitude, longitude, coalesce(project_count, 0) AS project_count
FROM (SELECT * FROM organisations WHERE name IS NOT NULL) FULL JOIN count_projects USING (name)
