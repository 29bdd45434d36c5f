-- uses: parsed_boundaries
SELECT feature_id, layer, status, len(shape) AS polygons, len(flatten(shape)) - len(shape) AS holes,
       len(corners) AS points,
       list_min([p[1] FOR p IN corners]) AS min_longitude, list_min([p[2] FOR p IN corners]) AS min_latitude,
       list_max([p[1] FOR p IN corners]) AS max_longitude, list_max([p[2] FOR p IN corners]) AS max_latitude,
       count(area_code) OVER (PARTITION BY layer, area_code) > 1 AS code_repeated
FROM (
    SELECT feature_id, layer, area_code, status, CASE WHEN status = 'ok' THEN polygons END AS shape,
           flatten(flatten(shape)) AS corners
    FROM parsed_boundaries
)
