SELECT replace(name, 'STP: ', 'ICS: ') AS name, bool_or(latitude IS NOT NULL AND longitude IS NOT NULL) AS located
FROM organisations
WHERE name IS NOT NULL
GROUP BY 1
