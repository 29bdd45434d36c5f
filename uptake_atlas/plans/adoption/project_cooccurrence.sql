-- uses: memberships
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY project_name) AS size FROM memberships)
SELECT a.project_name AS project_a, b.project_name AS project_b, count(*) AS shared,
       count(*) / (a.size + b.size - count(*)) AS jaccard,
       count(*) * (SELECT count(DISTINCT name) FROM memberships) / (a.size * b.size) AS lift
FROM sized a JOIN sized b USING (name)
WHERE a.project_name < b.project_name
GROUP BY a.project_name, b.project_name, a.size, b.size
HAVING count(*) >= 5
