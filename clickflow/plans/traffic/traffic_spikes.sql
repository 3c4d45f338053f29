WITH minutes AS (
    SELECT date_trunc('minute', event_time) AS minute_start, count(*) AS event_count
    FROM {{timed_events}}
    GROUP BY ALL
), compared AS (
    SELECT *,
           sum(event_count) OVER (ORDER BY minute_start RANGE INTERVAL 60 MINUTE PRECEDING)
               - event_count AS hour_before
    FROM minutes
)
SELECT minute_start, event_count, hour_before / 60 AS baseline,
       event_count / nullif(baseline, 0) AS ratio
FROM compared
WHERE event_count >= 10 AND 60 * event_count >= 4 * hour_before
