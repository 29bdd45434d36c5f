SELECT *
FROM (SELECT area_code AS lsoa_code FROM boundary_features WHERE layer = 'lsoa')
JOIN lsoa_ethnicity USING (lsoa_code)
JOIN lsoa_age USING (lsoa_code)
JOIN lsoa_deprivation USING (lsoa_code)
