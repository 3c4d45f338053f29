WITH logs AS {{parsed_logs}}, mentions AS (
    SELECT customer_id, viewed AS product_id, 'view' AS kind FROM logs
    UNION ALL
    SELECT customer_id, added, 'add' FROM logs
    UNION ALL
    SELECT customer_id, unnest(list_distinct(purchased)), 'purchase' FROM logs
), buyers AS (
    SELECT DISTINCT customer_id, product_id, true AS is_buyer FROM mentions WHERE kind = 'purchase'
)
SELECT product_id, count(*) FILTER (kind = 'view') AS view_count,
       count(*) FILTER (kind = 'add') AS cart_adds,
       count(*) FILTER (kind = 'purchase') AS purchases,
       count(DISTINCT customer_id) FILTER (kind = 'view') AS viewers,
       count(DISTINCT customer_id) FILTER (kind = 'view' AND is_buyer) AS converted_viewers,
       converted_viewers / nullif(viewers, 0) AS conversion_rate
FROM mentions LEFT JOIN buyers USING (customer_id, product_id)
WHERE product_id IS NOT NULL
GROUP BY product_id
