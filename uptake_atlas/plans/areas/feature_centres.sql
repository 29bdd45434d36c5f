-- uses: edges
WITH triangles AS (
    SELECT *, ((x0 - ox) * (y1 - oy) - (x1 - ox) * (y0 - oy)) / 2 AS signed FROM edges WHERE layer = 'lsoa'
), oriented AS (
    SELECT *, signed * sign(sum(signed) OVER (PARTITION BY feature_id, polygon_no, ring_no))
                     * CASE ring_no WHEN 1 THEN 1 ELSE -1 END AS area
    FROM triangles
)
SELECT feature_id, area_code, sum(area * (ox + x0 + x1) / 3) / sum(area) AS longitude,
       sum(area * (oy + y0 + y1) / 3) / sum(area) AS latitude
FROM oriented
GROUP BY ALL
HAVING sum(area) > 0
