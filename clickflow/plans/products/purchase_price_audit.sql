SELECT paid.file_id, paid.line_no, element_no, customer_id, shown.product_id,
       paid.event_time AS paid_at, try_cast(element.price AS DOUBLE) AS paid_price,
       shown.event_time AS shown_at, shown.price AS shown_price
FROM {{purchase_elements}} paid
JOIN {{sightings}} shown ON shown.product_id = element.product_id
WHERE usable
  AND (shown.event_time, shown.file_id, shown.line_no)
      <= (paid.event_time, paid.file_id, paid.line_no)
QUALIFY paid_price <> shown_price AND row_number() OVER (
    PARTITION BY paid.file_id, paid.line_no, element_no
    ORDER BY shown.event_time DESC, shown.file_id DESC, shown.line_no DESC, branch DESC) = 1
