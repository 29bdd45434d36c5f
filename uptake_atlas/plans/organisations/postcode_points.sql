SELECT upper(replace(postcode, ' ', '')) AS postcode_key, latitude AS north, longitude AS east
FROM postcodes
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND postcode_key <> ''
QUALIFY row_number() OVER (PARTITION BY postcode_key ORDER BY latitude, longitude) = 1
