-- uses: engagements, listed_names
SELECT name,
       count(*) FILTER (stage_number = 0) AS stage_0, count(*) FILTER (stage_number = 1) AS stage_1,
       count(*) FILTER (stage_number = 2) AS stage_2, count(*) FILTER (stage_number = 3) AS stage_3,
       count(*) FILTER (stage_number = 4) AS stage_4, count(*) FILTER (stage_number = 5) AS stage_5,
       count(*) FILTER (stage_number = 6) AS stage_6, count(*) FILTER (stage_number = 7) AS stage_7,
       count(*) FILTER (stage_number > 7) AS stage_other, count(stage_number) AS total,
       count(DISTINCT portfolio) AS portfolios
FROM engagements FULL JOIN listed_names USING (name)
GROUP BY name
