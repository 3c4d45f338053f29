-- The events of known customers, each with the number of its session.
SELECT *, count(*) FILTER (starts) OVER (PARTITION BY customer_id ORDER BY place) AS session_no
FROM (
    SELECT *,
           coalesce(lag(is_logout) OVER earlier
                    OR event_time > lag(event_time) OVER earlier + INTERVAL 300 SECOND,
                    true) AS starts
    FROM {{customer_events}}
    WINDOW earlier AS (PARTITION BY customer_id ORDER BY place)
)
