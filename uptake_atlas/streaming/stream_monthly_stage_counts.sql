-- uses: staged_history
SELECT strftime(exported_at, '%Y-%m') AS month, portfolio, stage_number,
       count(DISTINCT (name, project_name)) AS engagements
FROM (
    SELECT portfolio, name, project_name, exported_at, max(stage_number) AS stage_number
    FROM staged_history
    WHERE received_at <= exported_at + INTERVAL 840 HOUR
    GROUP BY ALL
)
GROUP BY ALL
