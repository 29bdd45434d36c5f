-- uses: observations
SELECT portfolio, project_name, count(*) AS starters, count(took) AS adopters, median(took) AS median_days,
       max(took)::INTEGER AS max_days
FROM (
    SELECT portfolio, project_name,
           (min(exported_at) FILTER (stage_number BETWEEN 5 AND 7))::DATE - min(exported_at)::DATE AS took
    FROM observations
    GROUP BY portfolio, name, project_name
    HAVING arg_min(stage_number, exported_at) < 5
)
GROUP BY ALL
