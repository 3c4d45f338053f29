WITH timed AS (
    SELECT *, arrived_at::DATE AS delivery FROM {{timed_events}}
), watermarks AS (
    SELECT delivery,
           max(max(event_time))
               OVER (ORDER BY delivery ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
               - INTERVAL 5 SECOND AS watermark_time
    FROM timed
    GROUP BY delivery
)
SELECT file_id, line_no, customer_id, event_time, window_start, watermark_time,
       date_diff('second', event_time, watermark_time) AS seconds_behind
FROM timed JOIN watermarks USING (delivery)
WHERE window_start + INTERVAL 5 SECOND <= watermark_time
