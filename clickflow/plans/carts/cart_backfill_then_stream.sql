WITH logs AS {{parsed_logs}}
SELECT customer_id,
       count(*) FILTER (arrived_at < (SELECT max(arrived_at)::DATE FROM logs)) AS backfilled_items,
       count(*) AS total_items, sum(added_value) AS total_price,
       last(added ORDER BY arrived_at, file_id, line_no) AS newest_product_id
FROM logs
WHERE added IS NOT NULL
GROUP BY customer_id
