-- uses: edges, feature_centres, sites
WITH points AS (
    SELECT longitude, latitude FROM feature_centres UNION SELECT longitude, latitude FROM sites
), enclosing AS (
    SELECT longitude, latitude, feature_id, layer, area_code, polygon_no, ring_no
    FROM points JOIN edges ON least(y0, y1) <= latitude AND latitude < greatest(y0, y1)
    WHERE longitude < x0 + (latitude - y0) * (x1 - x0) / (y1 - y0)
    GROUP BY ALL
    HAVING count(*) % 2 = 1
)
SELECT DISTINCT longitude, latitude, feature_id, layer, area_code
FROM enclosing
GROUP BY longitude, latitude, feature_id, layer, area_code, polygon_no
HAVING max(ring_no) = 1
