WITH pairings (level, dataset) AS (
    VALUES ('lsoa', 'ethnicity'), ('lsoa', 'age'), ('lsoa', 'deprivation'),
           ('la', 'deprivation'), ('la', 'population'), ('la', 'ethnicity')
), drawn AS (
    SELECT level, dataset, area_code FROM pairings JOIN boundary_features ON layer = level WHERE area_code IS NOT NULL
), counted AS (
    SELECT * FROM (
        SELECT 'la' AS level, dataset, la_code AS area_code FROM la_statistics
        UNION SELECT 'lsoa', 'ethnicity', lsoa_code FROM lsoa_ethnicity
        UNION SELECT 'lsoa', 'age', lsoa_code FROM lsoa_age
        UNION SELECT 'lsoa', 'deprivation', lsoa_code FROM lsoa_deprivation
    ) SEMI JOIN pairings USING (level, dataset)
    WHERE area_code IS NOT NULL
)
SELECT *, 'statistics' AS missing_from FROM (FROM drawn EXCEPT FROM counted)
UNION ALL
SELECT *, 'boundaries' FROM (FROM counted EXCEPT FROM drawn)
