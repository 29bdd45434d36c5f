-- uses: join_authority_statistics
SELECT la_code, la_name, unnest(['income_quintile', 'bame_pct', 'over_65_pct']) AS metric,
       unnest([income_quintile, bame_pct, over_65_pct]) AS value
FROM join_authority_statistics
