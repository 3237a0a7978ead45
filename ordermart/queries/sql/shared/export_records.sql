-- One row per element of each loaded export; a file without elements has one row of nulls.
WITH files AS (
    SELECT file_path, split_part(file_path, '/', -1) AS file_name,
           CASE WHEN json_valid(file_text) AND regexp_matches(file_text, '^\s*\[')
                THEN file_text -> '$[*]' END AS elements
    FROM export_files
    WHERE regexp_full_match(file_name, '(order|payment|shipment|refund)s_2023\.json')
), records AS (
    SELECT file_path, (generate_subscripts(elements, 1) - 1)::INT AS element_no,
           unnest(elements) AS record
    FROM files
), contents AS (
    SELECT file_path, element_no,
           list_sort(list(node.fullkey || '=' || CASE
               WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN node.atom::DOUBLE::VARCHAR
               ELSE coalesce(node.atom::VARCHAR, node.type) END)) AS content
    FROM records, json_tree(record) AS node
    GROUP BY ALL
)
SELECT file_path, file_name, element_no, record,
       CASE WHEN json_type(record) = 'OBJECT' THEN 'accepted'
            WHEN element_no IS NOT NULL OR elements IS NULL THEN 'rejected' END AS verdict,
       row_number() OVER (PARTITION BY file_name, content ORDER BY file_path, element_no) = 1
           AS is_first
FROM files LEFT JOIN records USING (file_path) LEFT JOIN contents USING (file_path, element_no)
