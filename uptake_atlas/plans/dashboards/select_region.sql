-- uses: ics_highlight, organisation_point_layer
WITH regions AS (SELECT * FROM ics_highlight WHERE selected = 'ICS: Suffolk and North East Essex')
SELECT 'region' AS kind, name, is_selected, project_count, projects, NULL::DOUBLE AS latitude, NULL::DOUBLE AS longitude
FROM regions
UNION ALL
SELECT 'point', name, NULL, project_count, projects, latitude, longitude
FROM organisation_point_layer WHERE EXISTS (FROM regions)
