-- uses: areas_within
SELECT *, lsoa_count / sum(lsoa_count) OVER (PARTITION BY old_code) AS share,
       row_number() OVER (PARTITION BY old_code ORDER BY lsoa_count DESC, new_code) = 1 AS is_main
FROM (
    SELECT d.la_code AS old_code, w.la_code AS new_code, count(DISTINCT lsoa_code) AS lsoa_count
    FROM lsoa_deprivation d JOIN areas_within w USING (lsoa_code)
    WHERE d.la_code IS NOT NULL AND w.la_code IS NOT NULL
    GROUP BY ALL
)
