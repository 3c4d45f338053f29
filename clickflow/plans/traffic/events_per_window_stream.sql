WITH timed AS (
    SELECT arrived_at::DATE AS delivery, event_time,
           time_bucket(INTERVAL 5 SECOND, event_time) AS window_start,
           window_start + INTERVAL 5 SECOND AS window_end
    FROM {{decoded_lines}}
    WHERE event_time IS NOT NULL
), watermarks AS (
    SELECT delivery,
           max(max(event_time))
               OVER (ORDER BY delivery ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
               - INTERVAL 5 SECOND AS watermark
    FROM timed
    GROUP BY delivery
)
SELECT window_start, window_end, count(*) AS event_count
FROM timed JOIN watermarks USING (delivery)
WHERE (watermark IS NULL OR window_end > watermark)
  AND window_end <= (SELECT max(event_time) FROM timed) - INTERVAL 5 SECOND
GROUP BY ALL
