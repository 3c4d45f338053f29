WITH known AS {{customer_events}}, lines AS (
    SELECT customer_id, event_time, place, unnest(purchased) AS product_id,
           generate_subscripts(purchased, 1) AS element_no
    FROM known
), credits AS (
    SELECT touch.event_source,
           row_number() OVER (same_line ORDER BY touch.place) AS touch_no,
           count(*) OVER same_line AS touches
    FROM lines
    LEFT JOIN (SELECT * FROM known WHERE event_source <> 'LoggedOut') AS touch
        ON touch.customer_id = lines.customer_id AND touch.viewed = lines.product_id
        AND touch.place < lines.place
        AND touch.event_time >= lines.event_time - INTERVAL 86400 SECOND
    WHERE lines.product_id IS NOT NULL
    WINDOW same_line AS (PARTITION BY lines.customer_id, lines.place, element_no)
)
SELECT event_source, count(*) FILTER (touch_no = 1) AS first_touch_lines,
       count(*) FILTER (touch_no = touches) AS last_touch_lines, sum(1 / touches) AS shared_lines
FROM credits
GROUP BY ALL
