-- uses: engagements, stage_transition_matrix
WITH RECURSIVE amounts (portfolio, project_name, step, stage_number, amount) AS (
    SELECT portfolio, project_name, 0, stage_number, count(*)::DOUBLE FROM engagements GROUP BY 1, 2, 4
    UNION ALL
    SELECT a.portfolio, project_name, step + 1, coalesce(to_stage, stage_number), sum(amount * coalesce(probability, 1))
    FROM amounts a LEFT JOIN stage_transition_matrix m ON m.portfolio = a.portfolio AND from_stage = stage_number
    WHERE step < 12
    GROUP BY 1, 2, 3, 4
)
SELECT portfolio, project_name, step,
       coalesce(sum(amount) FILTER (stage_number BETWEEN 5 AND 7), 0) AS expected_adopted,
       round(sum(amount))::BIGINT AS engagements
FROM amounts
WHERE step > 0
GROUP BY ALL
