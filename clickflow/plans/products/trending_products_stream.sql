WITH timed AS {{timed_events}}, mentions AS (
    SELECT event_time, viewed AS product_id, false AS is_add FROM timed
    UNION ALL
    SELECT event_time, added, true FROM timed
), counts AS (
    SELECT date_trunc('hour', event_time) AS hour_start, product_id,
           count(*) FILTER (is_add) AS cart_adds, count(*) FILTER (NOT is_add) AS view_count
    FROM mentions
    WHERE product_id IS NOT NULL
    GROUP BY ALL
)
SELECT hour_start,
       row_number() OVER (PARTITION BY hour_start
                          ORDER BY cart_adds DESC, view_count DESC, product_id)::INTEGER
           AS product_rank,
       product_id, cart_adds, view_count
FROM counts
WHERE cart_adds > 0
QUALIFY product_rank <= 10
