-- uses: listed_names
SELECT name, CASE WHEN located IS NULL THEN 'unlisted' ELSE 'no_coordinates' END AS reason, count(*) AS export_rows
FROM (SELECT replace(name, 'STP: ', 'ICS: ') AS name FROM portfolio_exports) LEFT JOIN listed_names USING (name)
WHERE name IS NOT NULL AND located IS NOT TRUE
GROUP BY ALL
