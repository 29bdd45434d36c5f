SELECT area_code AS la_code, area_name AS la_name, d.income_quintile, e.bame_pct, p.over_65_pct
FROM boundary_features
JOIN la_statistics d ON d.la_code = area_code AND d.dataset = 'deprivation'
JOIN la_statistics e ON e.la_code = area_code AND e.dataset = 'ethnicity'
JOIN la_statistics p ON p.la_code = area_code AND p.dataset = 'population'
WHERE layer = 'la' AND NOT starts_with(area_code, 'E09')
  AND NOT regexp_matches(area_name, 'South Oxfordshire|Oadby and Wigston|Harborough|Melton|Rutland')
