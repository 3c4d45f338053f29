WITH spans AS (
    SELECT date_trunc('minute', min(event_time)) AS first_minute,
           date_trunc('minute', max(event_time)) AS last_minute
    FROM {{session_events}}
    GROUP BY customer_id, session_no
)
SELECT minute_start, count(*) AS active_sessions,
       count(*) FILTER (minute_start = first_minute) AS started_sessions,
       count(*) FILTER (minute_start = last_minute) AS ended_sessions
FROM (
    SELECT *, unnest(generate_series(first_minute, last_minute, INTERVAL 1 MINUTE)) AS minute_start
    FROM spans
)
GROUP BY ALL
