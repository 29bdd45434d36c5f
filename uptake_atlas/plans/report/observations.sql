-- uses: staged_history
SELECT portfolio, name, project_name, exported_at, max(stage_number) AS stage_number FROM staged_history GROUP BY ALL
