-- uses: staged_exports
SELECT portfolio, name, project_name, max(stage_number) AS stage_number FROM staged_exports GROUP BY ALL
