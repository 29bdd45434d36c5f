-- uses: portfolio_drops
WITH numbered AS (SELECT * FROM observations JOIN portfolio_drops USING (portfolio, exported_at)), earlier AS (
    SELECT portfolio, name, project_name, next_drop AS exported_at, stage_number AS stage_before
    FROM numbered WHERE next_drop IS NOT NULL
), later AS (
    SELECT portfolio, name, project_name, exported_at, stage_number AS stage_after FROM numbered WHERE drop_no > 1
)
SELECT portfolio, name, project_name, exported_at,
       CASE WHEN stage_before IS NULL THEN 'added' WHEN stage_after IS NULL THEN 'removed'
            WHEN stage_after > stage_before THEN 'advanced' ELSE 'regressed' END AS change,
       stage_before, stage_after
FROM earlier FULL JOIN later USING (portfolio, name, project_name, exported_at)
WHERE stage_before IS DISTINCT FROM stage_after
