-- uses: observations
SELECT *
FROM (
    SELECT portfolio, name, project_name,
           arg_max(stage_number, exported_at) FILTER (exported_at < '2024-07-01') AS stage_number,
           bool_or(exported_at >= '2024-07-01' AND stage_number BETWEEN 5 AND 7) AS adopted
    FROM observations
    GROUP BY portfolio, name, project_name
)
WHERE stage_number < 5
