-- uses: region_features
SELECT feature_id, area_code, name AS area_name FROM region_features
