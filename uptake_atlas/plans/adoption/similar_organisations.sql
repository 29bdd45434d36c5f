-- uses: memberships
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY name) AS size FROM memberships QUALIFY size >= 5)
SELECT a.name AS name_a, b.name AS name_b, count(*) AS shared, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized a JOIN sized b USING (project_name)
WHERE a.name < b.name
GROUP BY a.name, b.name, a.size, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
