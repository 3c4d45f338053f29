-- Rebuilds the whole table after every delivery and compares each version with the one before.
WITH known AS {{customer_events}}, deliveries AS (
    SELECT delivery_day, row_number() OVER (ORDER BY delivery_day) AS delivery_no
    FROM (SELECT DISTINCT arrived_at::DATE AS delivery_day FROM known)
), delivered AS (
    SELECT delivery_no, customer_id, event_time, file_id, line_no, place,
           lag(is_logout) OVER earlier
               OR event_time > lag(event_time) OVER earlier + INTERVAL 300 SECOND AS starts
    FROM known JOIN deliveries ON arrived_at::DATE <= delivery_day
    WINDOW earlier AS (PARTITION BY delivery_no, customer_id ORDER BY place)
), versions AS (
    SELECT delivery_no, arg_min(file_id, place) AS first_file_id,
           arg_min(line_no, place) AS first_line_no,
           {'customer_id': customer_id, 'session_start': min(event_time),
            'session_end': max(event_time), 'total_events': count(*)} AS body
    FROM (
        SELECT *,
               count(*) FILTER (starts)
                   OVER (PARTITION BY delivery_no, customer_id ORDER BY place) AS session_no
        FROM delivered
    )
    GROUP BY delivery_no, customer_id, session_no
)
SELECT delivery_day, first_file_id, first_line_no,
       CASE WHEN earlier.body IS NULL THEN 'insert'
            WHEN later.body IS NULL THEN 'delete'
            ELSE 'update' END AS change_kind,
       unnest(coalesce(later.body, earlier.body))
FROM versions AS later
FULL JOIN (SELECT * REPLACE (delivery_no + 1 AS delivery_no) FROM versions) AS earlier
    USING (delivery_no, first_file_id, first_line_no)
JOIN deliveries USING (delivery_no)
WHERE earlier.body IS DISTINCT FROM later.body
