-- The raw log lines with their top-level keys; record is null unless the line is a JSON object.
SELECT *,
       CASE WHEN regexp_full_match(time_text, '\d\d?:\d\d?:\d{4} \d\d?:\d\d?:\d\d?')
                 AND time_text NOT LIKE '%:0000 %'
            THEN try_strptime(time_text, '%d:%m:%Y %H:%M:%S') END AS event_time
FROM (
    SELECT *,
           record ->> '$.timestamp' AS time_text,
           record ->> '$.CustomerId' AS customer_id,
           record ->> '$.Source' AS event_source,
           record ->> '$.EventType.AddToCart.ProductId' AS added,
           CASE WHEN json_type(record, '$.EventType.AddToCart.Price')
                     IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(record ->> '$.EventType.AddToCart.Price' AS DOUBLE) END AS price
    FROM (
        SELECT * REPLACE (make_timestamp(epoch_us(arrived_at)) AS arrived_at),
               CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{')
                    THEN line_text END::JSON AS record
        FROM log_lines
    )
)
