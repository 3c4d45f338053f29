SELECT customer_id, session_no, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS total_events, arg_max(is_logout, place) AS logged_out
FROM {{session_events}}
GROUP BY ALL
