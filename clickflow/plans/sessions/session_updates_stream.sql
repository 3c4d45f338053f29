WITH numbered AS (
    SELECT *,
           count(*) FILTER (last_logout OR arrived_at > last_arrival + INTERVAL 5 SECOND)
               OVER (PARTITION BY customer_id ORDER BY arrived_at) AS session_no
    FROM {{arrival_batches}}
)
SELECT customer_id, arrived_at AS update_time,
       sum(events) OVER (PARTITION BY customer_id, session_no ORDER BY arrived_at)::BIGINT
           AS total_events,
       NOT is_logout AS logged_in,
       CASE WHEN is_logout THEN 'logout' ELSE 'active' END AS reason
FROM numbered
UNION ALL
SELECT customer_id, arrived_at + INTERVAL 5 SECOND, 0, false, 'timeout'
FROM numbered
WHERE NOT is_logout AND arrived_at + INTERVAL 5 SECOND < coalesce(next_arrival, clock)
