WITH sessions AS (
    SELECT customer_id, min(event_time)::DATE AS session_day,
           first(event_source ORDER BY place) AS entry_source, count(*) AS total_events,
           arg_max(is_logout, place) AS logged_out,
           date_diff('second', min(event_time), max(event_time)) AS seconds
    FROM {{session_events}}
    GROUP BY customer_id, session_no
)
SELECT session_day, entry_source, count(*) AS sessions, count(DISTINCT customer_id) AS customers,
       count(*) FILTER (total_events = 1) AS bounces, count(*) FILTER (logged_out) AS logouts,
       avg(total_events) AS mean_events, median(seconds)::DOUBLE AS median_seconds
FROM sessions
GROUP BY ALL
