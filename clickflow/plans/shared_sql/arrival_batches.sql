-- Each customer's raw log events per instant of arrival, with the batch before and the clock's end.
SELECT *,
       lag(arrived_at) OVER earlier AS last_arrival,
       lag(is_logout) OVER earlier AS last_logout,
       lead(arrived_at) OVER earlier AS next_arrival,
       max(arrived_at) OVER () AS clock
FROM (
    SELECT customer_id, arrived_at, count(*) AS events,
           bool_or(event_source IS NOT DISTINCT FROM 'LoggedOut') AS is_logout
    FROM {{decoded_lines}}
    WHERE event_time IS NOT NULL
    GROUP BY ALL
)
WINDOW earlier AS (PARTITION BY customer_id ORDER BY arrived_at)
