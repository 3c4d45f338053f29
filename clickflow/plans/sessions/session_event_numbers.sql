SELECT file_id, line_no, customer_id, event_time, session_no,
       row_number() OVER same_session AS event_no,
       date_diff('second', event_time, lead(event_time) OVER same_session) AS dwell_seconds,
       NOT is_logout AS logged_in
FROM {{session_events}}
WINDOW same_session AS (PARTITION BY customer_id, session_no ORDER BY place)
