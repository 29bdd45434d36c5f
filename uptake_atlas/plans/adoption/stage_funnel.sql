-- uses: engagements
SELECT portfolio, project_name, step::INTEGER AS stage_number, count(*) FILTER (e.stage_number = step) AS at_stage,
       count(*) FILTER (e.stage_number >= step) AS reached,
       reached / nullif(count(*) FILTER (step > 0 AND e.stage_number >= step - 1), 0) AS conversion
FROM engagements e, range(8) steps (step)
WHERE e.stage_number <= 7
GROUP BY 1, 2, 3
