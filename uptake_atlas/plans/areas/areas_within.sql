-- uses: feature_centres, covering_features
SELECT s.feature_id AS lsoa_feature_id, a.feature_id AS la_feature_id, s.area_code AS lsoa_code, a.area_code AS la_code,
       longitude, latitude
FROM feature_centres s JOIN covering_features a USING (longitude, latitude)
WHERE layer = 'la'
