-- uses: sites, lsoa_gazetteer
SELECT s.*, lsoa_code, population, imd_decile,
       12742 * asin(sqrt(least(1, sin(radians(s.latitude - g.latitude) / 2) ** 2
           + cos(radians(g.latitude)) * cos(radians(s.latitude))
               * sin(radians(s.longitude - g.longitude) / 2) ** 2))) AS km
FROM sites s, lsoa_gazetteer g
