WITH items AS {{basket_items}}, counts AS (
    SELECT product_id, count(*) AS baskets FROM items GROUP BY ALL
), pairs AS (
    SELECT a.product_id, b.product_id AS partner_id, count(*) AS shared_baskets
    FROM items AS a JOIN items AS b USING (file_id, line_no)
    WHERE a.product_id <> b.product_id
    GROUP BY ALL
    HAVING shared_baskets >= 3
)
SELECT pairs.product_id,
       row_number() OVER (PARTITION BY pairs.product_id
                          ORDER BY shared_baskets DESC, partner_id)::INTEGER AS partner_rank,
       partner_id, shared_baskets, shared_baskets / own.baskets AS confidence,
       confidence / (partner.baskets / (SELECT count(DISTINCT (file_id, line_no)) FROM items))
           AS lift
FROM pairs
JOIN counts AS own ON own.product_id = pairs.product_id
JOIN counts AS partner ON partner.product_id = partner_id
QUALIFY partner_rank <= 5
