WITH known AS {{customer_events}}
SELECT adds.file_id, adds.line_no, adds.customer_id, adds.added AS product_id,
       adds.event_time AS add_time, count(*) AS matching_views,
       min(date_diff('second', views.event_time, adds.event_time)) AS seconds_since_view
FROM known AS adds
JOIN known AS views ON views.customer_id = adds.customer_id AND views.viewed = adds.added
    AND views.event_time BETWEEN adds.event_time - INTERVAL 300 SECOND AND adds.event_time
GROUP BY ALL
