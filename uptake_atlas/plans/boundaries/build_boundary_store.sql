-- uses: shapes
SELECT feature_id, layer, area_code, area_name, geometry_type, hex(st_aswkb(st_geomfromgeojson(geometry))) AS wkb_hex
FROM shapes
