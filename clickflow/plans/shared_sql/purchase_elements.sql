-- The elements of purchases with a valid time; units and line_value are null if they are unusable.
SELECT *,
       CASE WHEN usable THEN try_cast(element.quantity AS BIGINT) END AS units,
       try_cast(element.price AS DECIMAL(20, 2)) * units::DECIMAL(6, 0) AS line_value
FROM (
    SELECT *,
           coalesce(regexp_full_match(element.price, '\d{1,9}(\.\d\d?)?')
                    AND regexp_full_match(element.quantity, '\d{1,6}'), false) AS usable
    FROM (
        SELECT *, unnest(event_type.purchase) AS element,
               generate_subscripts(event_type.purchase, 1)::INTEGER AS element_no
        FROM {{timed_events}}
    )
)
