-- uses: sites, prepared_report
SELECT zoom,
       least(greatest(floor(2 ** zoom * (longitude + 180) / 360), 0), 2 ** zoom - 1)::INTEGER AS tile_x,
       least(greatest(floor(2 ** zoom * (1 - asinh(tan(radians(latitude))) / pi()) / 2), 0), 2 ** zoom - 1)::INTEGER
           AS tile_y,
       count(*) AS sites, coalesce(sum(row_count), 0)::BIGINT AS project_count,
       avg(latitude) AS latitude, avg(longitude) AS longitude
FROM sites LEFT JOIN (SELECT name, count(*) AS row_count FROM prepared_report GROUP BY name) USING (name),
     (VALUES (6), (9), (12)) zooms (zoom)
GROUP BY 1, 2, 3
