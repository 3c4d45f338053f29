-- The server log rows with a valid time, each with the start of its five-second window.
SELECT *, time_bucket(INTERVAL 5 SECOND, event_time) AS window_start
FROM {{parsed_logs}}
WHERE event_time IS NOT NULL
