-- uses: observations
SELECT portfolio, name, project_name, min(exported_at) AS first_seen, max(exported_at) AS last_seen,
       arg_max(stage_number, exported_at) AS latest_stage,
       min(exported_at) FILTER (stage_number BETWEEN 5 AND 7) AS adopted_at,
       count(DISTINCT stage_number) = 1 AND latest_stage < 5 AND last_seen >= first_seen + INTERVAL 4320 HOUR AS stalled
FROM observations
GROUP BY portfolio, name, project_name
