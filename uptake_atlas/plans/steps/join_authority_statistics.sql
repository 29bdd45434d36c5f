-- uses: rename_columns
SELECT a.*, d.income_quintile, e.bame_pct, p.over_65_pct
FROM rename_columns a
JOIN la_statistics d ON d.la_code = a.la_code AND d.dataset = 'deprivation'
JOIN la_statistics e ON e.la_code = a.la_code AND e.dataset = 'ethnicity'
JOIN la_statistics p ON p.la_code = a.la_code AND p.dataset = 'population'
