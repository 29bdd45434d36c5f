SELECT DISTINCT replace(name, 'STP: ', 'ICS: ') AS name, latitude, longitude
FROM organisations
WHERE name IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
