-- uses: observations
WITH drops AS (
    SELECT portfolio, exported_at AS as_of, count(*) AS total, count(*) FILTER (stage_number BETWEEN 5 AND 7) AS adopted
    FROM observations GROUP BY ALL
), months AS (
    SELECT unnest(generate_series(date_trunc('month', min(as_of)), max(as_of), INTERVAL 1 MONTH)) AS first_day
    FROM drops
), standing AS (
    SELECT portfolio, first_day, max(as_of) AS as_of
    FROM months JOIN drops ON as_of < first_day + INTERVAL 1 MONTH GROUP BY ALL
)
SELECT portfolio, strftime(first_day, '%Y-%m') AS month, as_of, total AS engagements, adopted,
       adopted - lag(adopted) OVER (PARTITION BY portfolio ORDER BY first_day) AS adopted_change
FROM standing JOIN drops USING (portfolio, as_of)
