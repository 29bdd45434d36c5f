-- uses: observations
WITH moves AS (
    SELECT portfolio, stage_number AS to_stage,
           lag(stage_number) OVER (PARTITION BY portfolio, name, project_name ORDER BY exported_at) AS from_stage
    FROM observations
)
SELECT portfolio, from_stage, to_stage, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY portfolio, from_stage) AS probability
FROM moves
WHERE from_stage IS NOT NULL
GROUP BY portfolio, from_stage, to_stage
