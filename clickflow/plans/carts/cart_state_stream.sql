SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY arrived_at DESC, file_id, line_no)
           AS cart_position,
       added AS product_id, price,
       count(*) OVER (PARTITION BY customer_id) AS total_items,
       coalesce(sum(price) OVER (PARTITION BY customer_id), 0) AS total_price
FROM {{decoded_lines}}
WHERE added IS NOT NULL
