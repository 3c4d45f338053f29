WITH kept AS (
    SELECT *,
           lag(is_logout) OVER earlier
               OR event_time > lag(event_time) OVER earlier + INTERVAL 300 SECOND AS starts
    FROM {{customer_events}}
    WHERE arrived_at <= event_time + INTERVAL 3600 SECOND
    WINDOW earlier AS (PARTITION BY customer_id ORDER BY place)
)
SELECT arg_min(file_id, place) AS first_file_id, arg_min(line_no, place) AS first_line_no,
       customer_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS total_events,
       CASE WHEN arg_max(is_logout, place) THEN 'logout' ELSE 'timeout' END AS end_reason
FROM (
    SELECT *, sum(IF(starts, 1, 0)) OVER so_far AS session_no
    FROM kept
    WINDOW so_far AS (PARTITION BY customer_id ORDER BY place ROWS UNBOUNDED PRECEDING)
)
GROUP BY customer_id, session_no
HAVING session_end + INTERVAL 3900 SECOND < (SELECT max(arrived_at) FROM kept)
