-- uses: overall_view, organisation_point_layer
SELECT 'area' AS kind, area_key, area_name AS name, value, value_class,
       NULL::DOUBLE AS latitude, NULL::DOUBLE AS longitude, NULL::VARCHAR AS projects
FROM overall_view WHERE level = 'lsoa' AND metric = 'imd_decile'
UNION ALL
SELECT 'point', NULL, name, project_count, count_class, latitude, longitude, projects FROM organisation_point_layer
