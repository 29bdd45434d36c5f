-- uses: organisation_point_layer
SELECT count_class, min(project_count) AS lowest, max(project_count) AS highest, count(*) AS points
FROM organisation_point_layer
GROUP BY count_class
