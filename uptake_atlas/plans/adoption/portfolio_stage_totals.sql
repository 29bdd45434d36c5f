-- uses: engagements
SELECT level, CASE WHEN by_portfolio THEN portfolio ELSE '*' END AS portfolio,
       CASE WHEN by_stage THEN stage_number ELSE -1 END AS stage_number,
       count(*) AS engagements, count(DISTINCT name) AS organisations,
       count(DISTINCT (portfolio, project_name)) AS projects
FROM engagements,
     (VALUES ('portfolio_stage', true, true), ('portfolio', true, false), ('stage', false, true), ('all', false, false))
         levels (level, by_portfolio, by_stage)
GROUP BY 1, 2, 3
