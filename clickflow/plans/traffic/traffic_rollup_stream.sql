WITH windows AS (
    SELECT window_start, count(*) AS events FROM {{timed_events}} GROUP BY ALL
)
SELECT grain, date_trunc(grain, window_start) AS period_start, sum(events)::BIGINT AS event_count,
       count(*) AS active_windows, max(events) AS peak_count,
       first(window_start ORDER BY events DESC, window_start) AS peak_start
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM windows)
GROUP BY ALL
