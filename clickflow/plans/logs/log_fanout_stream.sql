WITH routed AS (
    SELECT arrived_at::DATE AS arrival_day,
           ((record ->> '$.EventType.ProductView.ProductId') IS NOT NULL)::BIGINT AS views,
           (added IS NOT NULL)::BIGINT AS cart_adds,
           coalesce(json_array_length(record, '$.EventType.Purchase'), 0)::BIGINT AS purchase_lines,
           (views + cart_adds + purchase_lines = 0)::BIGINT AS unrouted
    FROM {{decoded_lines}}
)
SELECT target, arrival_day, sum(written)::BIGINT AS row_count, count(*) AS line_count
FROM routed UNPIVOT (written FOR target IN (views, cart_adds, purchase_lines, unrouted))
WHERE written > 0
GROUP BY ALL
