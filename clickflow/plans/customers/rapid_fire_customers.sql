WITH loads AS (
    SELECT customer_id, event_time,
           count(*) OVER (PARTITION BY customer_id ORDER BY event_time
                          RANGE INTERVAL 59 SECOND PRECEDING) AS recent
    FROM {{customer_events}}
)
SELECT customer_id, max(recent) AS peak_events,
       first(event_time ORDER BY recent DESC, event_time) AS peak_time,
       count(*) FILTER (recent >= 30) AS rapid_events, count(*) AS total_events
FROM loads
GROUP BY ALL
HAVING peak_events >= 30
