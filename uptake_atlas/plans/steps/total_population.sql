SELECT *, age_0_24 + age_25_49 + age_50_64 + age_65_plus AS population FROM lsoa_age
