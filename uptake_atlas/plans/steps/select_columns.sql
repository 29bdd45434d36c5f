-- uses: lsoa_profile
SELECT lsoa_name, bame_pct, over_65_pct, imd_decile FROM lsoa_profile
