WITH RECURSIVE items AS {{basket_items}}, links AS (
    SELECT a.product_id, b.product_id AS partner_id
    FROM items AS a JOIN items AS b USING (file_id, line_no)
    GROUP BY ALL
    HAVING count(*) >= 3
), reached AS (
    SELECT product_id AS origin, product_id FROM items
    UNION
    SELECT origin, partner_id FROM reached JOIN links USING (product_id)
)
SELECT origin AS product_id, min(reached.product_id) AS group_id, count(*) AS group_size
FROM reached
GROUP BY origin
