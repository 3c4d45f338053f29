SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end, count(*) AS event_count
FROM {{timed_events}}
GROUP BY ALL
