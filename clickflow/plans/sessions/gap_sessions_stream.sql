WITH paused AS (
    SELECT customer_id, event_time, place,
           event_time > lag(event_time) OVER (PARTITION BY customer_id ORDER BY place)
               + INTERVAL 300 SECOND AS after_pause
    FROM {{customer_events}}
)
SELECT customer_id, min(event_time) AS session_start,
       max(event_time) + INTERVAL 300 SECOND AS session_end, count(*) AS total_events
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY place) AS burst
    FROM paused
)
GROUP BY customer_id, burst
HAVING session_end <= (SELECT max(event_time) FROM paused) - INTERVAL 5 SECOND
