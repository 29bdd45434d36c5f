SELECT * REPLACE (
    make_timestamp(epoch_us(exported_at)) AS exported_at, make_timestamp(epoch_us(received_at)) AS received_at
)
FROM export_history
UNION ALL BY NAME
SELECT * FROM portfolio_exports
