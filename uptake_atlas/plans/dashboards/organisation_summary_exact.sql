-- uses: prepared_report
WITH listed AS (
    SELECT replace(name, 'STP: ', 'ICS: ') AS name, latitude, longitude FROM organisations WHERE name IS NOT NULL
), reported AS (
    SELECT name, count(*) AS project_count,
           replace(string_agg(project_name, '<br>' ORDER BY portfolio, row_seq), chr(10), '<br>') AS projects
    FROM prepared_report WHERE name IS NOT NULL GROUP BY name
)
SELECT name, latitude, longitude, coalesce(project_count, 0) AS project_count, coalesce(projects, '') AS projects
FROM listed FULL JOIN reported USING (name)
