-- uses: assign_sites_to_areas, engagements
SELECT portfolio, coalesce(decile, 0) AS imd_decile, count(DISTINCT name) AS organisations, count(*) AS engagements,
       count(*) FILTER (stage_number BETWEEN 5 AND 7) AS adopted, adopted / count(*) AS adoption_rate
FROM engagements
LEFT JOIN (
    SELECT name, min(imd_decile) AS decile
    FROM assign_sites_to_areas JOIN lsoa_deprivation USING (lsoa_code) GROUP BY name
) USING (name)
GROUP BY 1, 2
