WITH timed AS {{timed_events}}, frontiers AS (
    SELECT arrived_at,
           max(max(event_time)) OVER (
               ORDER BY arrived_at ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW) AS frontier
    FROM timed
    GROUP BY arrived_at
), behind AS (
    SELECT window_start, date_diff('second', window_start, frontier) - 5 AS seconds
    FROM timed JOIN frontiers USING (arrived_at)
)
SELECT delay_seconds, count(window_start) AS late_events,
       count(DISTINCT window_start) AS affected_windows,
       count(window_start) / (SELECT nullif(count(*), 0) FROM timed) AS late_share
FROM (VALUES (5), (60), (300), (3600), (86400)) AS delays (delay_seconds)
LEFT JOIN behind ON seconds >= delay_seconds
GROUP BY delay_seconds
