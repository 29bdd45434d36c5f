WITH sent AS (
    SELECT file_name, make_timestamp(epoch_us(exported_at)) AS made, count(DISTINCT received_at) AS times,
           make_timestamp(min(epoch_us(received_at))) AS arrived
    FROM export_history GROUP BY 1, 2
), judged AS (
    SELECT *, strftime(made, '%Y-%m') AS month,
           EXISTS (FROM sent l
           WHERE l.file_name = d.file_name AND l.made > d.made AND l.arrived < d.arrived) AS is_overtaken
    FROM sent d
), months AS (
    SELECT file_name,
           strftime(unnest(generate_series(since, (SELECT max(made) FROM sent), INTERVAL 1 MONTH)), '%Y-%m') AS month
    FROM (SELECT file_name, date_trunc('month', min(made)) AS since FROM sent GROUP BY file_name)
)
SELECT file_name, month, count(made) AS drops, coalesce(sum(times), 0)::BIGINT AS deliveries,
       count(*) FILTER (is_overtaken) AS overtaken, max(arrived::DATE - made::DATE)::INTEGER AS max_delay_days
FROM months LEFT JOIN judged USING (file_name, month)
GROUP BY ALL
