-- uses: overall_view, shapes, region_features
-- Features with one key, and for authorities one name, give equal rows of the view, so each owns an equal share.
WITH features AS (
    SELECT feature_id, layer AS level, CASE layer WHEN 'ics' THEN name ELSE b.area_code END AS area_key,
           CASE layer WHEN 'la' THEN area_name ELSE '' END AS own_name,
           row_number() OVER alike - 1 AS turn, count(*) OVER alike AS copies
    FROM boundary_features b LEFT JOIN region_features USING (feature_id)
    WINDOW alike AS (PARTITION BY layer, area_key, own_name)
), dealt AS (
    SELECT *, CASE level WHEN 'la' THEN area_name ELSE '' END AS own_name,
           row_number() OVER (PARTITION BY level, area_key, area_name, metric, value) AS number
    FROM overall_view
)
SELECT level, area_key, metric, value, feature_id, geometry_type, len(flatten(flatten(polygons))) AS point_count
FROM dealt JOIN features USING (level, area_key, own_name) JOIN shapes USING (feature_id)
WHERE number % copies = turn
