WITH RECURSIVE views AS (
    SELECT viewed, is_purchase,
           lead(event_time) OVER later <= event_time + INTERVAL 300 SECOND AS in_time,
           lead(is_purchase) OVER later AS next_is_purchase,
           lead(viewed) OVER later AS next_viewed
    FROM {{customer_events}}
    WHERE viewed IS NOT NULL OR is_purchase
    WINDOW later AS (PARTITION BY customer_id ORDER BY place)
    QUALIFY NOT is_purchase
), chances AS (
    SELECT 1 AS step, viewed AS product_id, count(*) AS view_count,
           avg(CASE WHEN in_time AND next_is_purchase THEN 1 ELSE 0 END) AS chance
    FROM views
    GROUP BY viewed
    UNION ALL
    SELECT own.step + 1, viewed, count(*),
           avg(CASE WHEN in_time AND next_is_purchase THEN 1
                    WHEN in_time THEN successor.chance ELSE 0 END)
    FROM views
    JOIN chances AS own ON own.product_id = viewed
    LEFT JOIN chances AS successor ON successor.product_id = next_viewed
    WHERE own.step < 10
    GROUP BY own.step, viewed
)
SELECT product_id, view_count, arg_min(chance, step) AS direct_chance,
       arg_max(chance, step) AS purchase_chance
FROM chances
GROUP BY ALL
