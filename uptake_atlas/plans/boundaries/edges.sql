-- uses: shapes
WITH parts AS (
    SELECT feature_id, layer, area_code, generate_subscripts(polygons, 1) AS polygon_no, unnest(polygons) AS rings
    FROM shapes
), outlines AS (
    SELECT * EXCLUDE (rings), generate_subscripts(rings, 1) AS ring_no, unnest(rings) AS ring FROM parts
), ends AS (
    SELECT * EXCLUDE (ring), ring[1] AS origin, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM outlines
)
SELECT * EXCLUDE (origin, a, b), origin[1] AS ox, origin[2] AS oy, a[1] AS x0, a[2] AS y0, b[1] AS x1, b[2] AS y1
FROM ends
