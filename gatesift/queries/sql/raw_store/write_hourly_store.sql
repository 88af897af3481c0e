SELECT
    * EXCLUDE (log_file),
    strftime(timezone('UTC', datetime), '%Y-%m-%d') AS store_date,
    strftime(timezone('UTC', datetime), '%H') AS store_hour
FROM firewall_events
