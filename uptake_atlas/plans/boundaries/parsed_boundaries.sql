WITH objects AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(geometry) THEN geometry::JSON END AS parsed FROM boundary_features
), typed AS MATERIALIZED (
    SELECT *, parsed ->> 'type' AS geometry_type,
           CASE geometry_type WHEN 'Polygon' THEN '[' || (parsed -> 'coordinates') || ']'
                              WHEN 'MultiPolygon' THEN (parsed -> 'coordinates')::VARCHAR END AS coordinates
    FROM objects
), nested AS MATERIALIZED (
    SELECT *,
           CASE WHEN regexp_full_match(
               regexp_replace(regexp_replace(coordinates, '\[[-+0-9.eE]+,[-+0-9.eE]+\]', 'p', 'g'), '\[p(,p){3,}\]',
                      'r', 'g'),
               '\[\[r(,r)*\](,\[r(,r)*\])*\]'
           ) THEN coordinates::JSON::DOUBLE[][][][] END AS polygons
    FROM typed
)
SELECT feature_id, layer, area_code, area_name, geometry, geometry_type, polygons,
       CASE WHEN geometry IS NULL THEN 'missing'
            WHEN json_type(parsed) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
            WHEN coalesce(geometry_type, '') NOT IN ('Polygon', 'MultiPolygon') THEN 'wrong_type'
            WHEN len([ring FOR ring IN flatten(polygons) IF ring[1] <> ring[-1]]) = 0 THEN 'ok'
            ELSE 'bad_rings' END AS status
FROM nested
