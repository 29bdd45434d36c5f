-- uses: edges
WITH directed AS (
    SELECT layer, area_code, x0, y0, x1, y1 FROM edges UNION SELECT layer, area_code, x1, y1, x0, y0 FROM edges
)
SELECT layer, a.area_code AS code_a, b.area_code AS code_b, count(*) // 2 AS shared_edges
FROM directed a JOIN directed b USING (layer, x0, y0, x1, y1)
WHERE a.area_code < b.area_code AND (x0 <> x1 OR y0 <> y1)
GROUP BY ALL
