-- The distinct products of each purchase.
SELECT DISTINCT file_id, line_no, product_id
FROM (SELECT file_id, line_no, unnest(purchased) AS product_id FROM {{parsed_logs}})
WHERE product_id IS NOT NULL
