-- uses: sites, covering_features
SELECT name, latitude, longitude, min(area_code) FILTER (layer = 'lsoa') AS lsoa_code,
       min(area_code) FILTER (layer = 'la') AS la_code, min(area_code) FILTER (layer = 'ics') AS ics_code
FROM sites LEFT JOIN covering_features USING (latitude, longitude)
GROUP BY ALL
