-- uses: total_population
SELECT lsoa_code, age_65_plus, population,
       round_even(100 * (age_65_plus / nullif(population, 0)) * 10, 0) / 10 AS over_65_pct
FROM total_population
