-- uses: engagements
SELECT portfolio,
       row_number() OVER (PARTITION BY portfolio ORDER BY adopted DESC, total DESC, project_name)::INTEGER AS position,
       project_name, adopted, total AS engagements
FROM (
    SELECT portfolio, project_name, count(*) FILTER (stage_number BETWEEN 5 AND 7) AS adopted, count(*) AS total
    FROM engagements GROUP BY ALL
)
QUALIFY position <= 5
