-- uses: staged_exports
SELECT portfolio, name, project_name, count(DISTINCT stage_number) AS stage_count, min(stage_number) AS lowest_stage,
       max(stage_number) AS highest_stage, arg_max(stage_number, row_seq) AS last_stage
FROM staged_exports
GROUP BY ALL
HAVING stage_count > 1
