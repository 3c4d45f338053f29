WITH RECURSIVE items AS {{basket_items}}, occurrences AS (
    SELECT file_id, line_no, [product_id] AS members FROM items
    UNION ALL
    SELECT file_id, line_no, list_append(members, product_id)
    FROM occurrences JOIN items USING (file_id, line_no)
    WHERE len(members) < 4 AND product_id > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, product_id) >= 5
)
SELECT members[1] AS product_1, members[2] AS product_2, members[3] AS product_3,
       members[4] AS product_4, len(members)::INTEGER AS set_size, count(*) AS baskets,
       count(*) / (SELECT count(DISTINCT (file_id, line_no)) FROM items) AS support
FROM occurrences
WHERE len(members) >= 2
GROUP BY members
