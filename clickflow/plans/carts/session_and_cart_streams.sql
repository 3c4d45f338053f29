WITH numbered AS (
    SELECT *,
           1 + count(*) FILTER (last_logout OR arrived_at > last_arrival + INTERVAL 300 SECOND)
               OVER (PARTITION BY customer_id ORDER BY arrived_at) AS session_no
    FROM {{arrival_batches}}
), last_sessions AS (
    SELECT customer_id, session_no, is_logout,
           NOT is_logout AND arrived_at + INTERVAL 300 SECOND < clock AS timed_out,
           sum(events) OVER (PARTITION BY customer_id, session_no)::BIGINT AS session_events
    FROM numbered
    QUALIFY next_arrival IS NULL
), carts AS (
    SELECT customer_id, count(*) AS items, sum(price) AS price
    FROM {{decoded_lines}}
    WHERE added IS NOT NULL
    GROUP BY ALL
)
SELECT coalesce(last_sessions.customer_id, carts.customer_id) AS customer_id,
       CASE WHEN timed_out THEN 0 ELSE session_events END AS total_events,
       NOT (is_logout OR timed_out) AS logged_in,
       coalesce(session_no, 0) AS sessions,
       coalesce(items, 0) AS total_items,
       coalesce(price, 0) AS total_price
FROM last_sessions
FULL JOIN carts ON last_sessions.customer_id IS NOT DISTINCT FROM carts.customer_id
