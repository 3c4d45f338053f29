SELECT regexp_replace(tree.fullkey[3:], '\[\d+\]', '[]', 'g') AS field_path,
       CASE WHEN tree.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN tree.type = 'VARCHAR' THEN 'string'
            ELSE lower(tree.type) END AS json_type,
       count(*) AS value_count,
       count(DISTINCT (file_id, line_no)) AS line_count,
       min(arrived_at) AS first_arrival
FROM {{decoded_lines}} AS lines, json_tree(lines.record) AS tree
WHERE tree.fullkey <> '$'
GROUP BY ALL
