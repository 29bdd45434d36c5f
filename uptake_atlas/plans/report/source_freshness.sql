SELECT *, source_count > 0 AND (target_time IS NULL OR newest_source > target_time) AS stale
FROM (
    SELECT folder, dataset,
           count(*) FILTER (kind = 'source') AS source_count,
           make_timestamp(max(epoch_us(modified_at)) FILTER (kind = 'source')) AS newest_source,
           make_timestamp(max(epoch_us(modified_at)) FILTER (kind = 'target')) AS target_time
    FROM data_files
    WHERE dataset IN ('report', 'lsoa', 'la', 'ics')
    GROUP BY folder, dataset
)
