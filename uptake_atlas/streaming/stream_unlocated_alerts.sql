-- uses: listed_names
SELECT name, CASE WHEN located IS NULL THEN 'unlisted' ELSE 'no_coordinates' END AS reason,
       make_timestamp(epoch_us(received_at)) AS first_received, file_name AS first_file
FROM (SELECT * REPLACE (replace(name, 'STP: ', 'ICS: ') AS name) FROM export_history)
LEFT JOIN listed_names USING (name)
WHERE name IS NOT NULL AND located IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY name ORDER BY received_at, file_name) = 1
