-- uses: portfolio_drops
SELECT portfolio, name, project_name, min(exported_at) AS valid_from, last(next_drop ORDER BY exported_at) AS valid_to,
       stage_number, count(*) AS drops
FROM (
    SELECT *, drop_no - row_number()
               OVER (PARTITION BY portfolio, name, project_name, stage_number ORDER BY drop_no) AS run
    FROM observations JOIN portfolio_drops USING (portfolio, exported_at)
)
GROUP BY portfolio, name, project_name, stage_number, run
