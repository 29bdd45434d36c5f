-- uses: authority_code_crosswalk
WITH own AS (
    SELECT la_code, 'over_65_pct' AS metric, avg(DISTINCT over_65_pct) AS given
    FROM la_statistics WHERE dataset = 'population' GROUP BY la_code
    UNION ALL
    SELECT la_code, 'bame_pct', avg(DISTINCT bame_pct) FROM la_statistics WHERE dataset = 'ethnicity' GROUP BY la_code
), estimates AS (
    SELECT new_code AS la_code, metric, sum(given * lsoa_count) / sum(lsoa_count) AS inherited
    FROM authority_code_crosswalk JOIN own ON own.la_code = old_code
    WHERE is_main AND given IS NOT NULL
    GROUP BY new_code, metric
), wanted AS (
    SELECT DISTINCT area_code AS la_code, unnest(['over_65_pct', 'bame_pct']) AS metric
    FROM boundary_features WHERE layer = 'la' AND area_code IS NOT NULL
)
SELECT la_code, metric, coalesce(given, inherited) AS value,
       CASE WHEN given IS NOT NULL THEN 'given' WHEN inherited IS NOT NULL THEN 'predecessors'
                  ELSE 'missing' END AS origin
FROM wanted LEFT JOIN own USING (la_code, metric) LEFT JOIN estimates USING (la_code, metric)
