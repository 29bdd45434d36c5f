-- uses: combined_report
SELECT name, count(*) AS project_count FROM combined_report WHERE name IS NOT NULL GROUP BY name
