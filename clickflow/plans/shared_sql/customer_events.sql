-- The events of known customers, each with its place among that customer's events.
SELECT *,
       row_number() OVER (PARTITION BY customer_id ORDER BY event_time, file_id, line_no) AS place
FROM {{timed_events}}
WHERE customer_id IS NOT NULL
