-- uses: site_distances, adoptions
SELECT lsoa_code, best.name AS name, best.km AS distance_km
FROM lsoa_gazetteer
LEFT JOIN (
    SELECT lsoa_code, min({'km': km, 'name': name}) AS best
    FROM site_distances SEMI JOIN adoptions USING (name)
    GROUP BY lsoa_code
) USING (lsoa_code)
