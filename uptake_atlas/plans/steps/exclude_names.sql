-- uses: rename_columns
SELECT * FROM rename_columns
WHERE NOT regexp_matches(la_name, 'South Oxfordshire|Oadby and Wigston|Harborough|Melton|Rutland')
