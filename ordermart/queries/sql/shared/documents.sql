-- with: parsed_events
-- Everything that has fields: each envelope, each payload per entity, and each list element.
WITH routed AS (
    SELECT row_no, entity, doc,
           list_filter(json_extract(doc, ['$.items', '$.line_items', '$.refunded_items',
                                          '$.items_refunded', '$.updates']),
                       lambda item, i: json_type(item) = 'ARRAY' AND i IN list_keys)[1] AS items
    FROM parsed_events
    JOIN (VALUES ('order', [1, 2]), ('payment', []), ('refund', [1, 3, 4]), ('shipment', [5]))
        AS entities(entity, list_keys) ON contains(lower(event_type), entity)
)
SELECT row_no, entity, entity AS shape, 0 AS element_no, doc::JSON AS doc,
       json_array_length(items) AS list_length
FROM routed
UNION ALL
SELECT row_no, entity, if(entity = 'shipment', 'entry', 'line'),
       generate_subscripts(items -> '$[*]', 1), unnest(items -> '$[*]'), json_array_length(items)
FROM routed
UNION ALL
SELECT row_no, 'envelope', 'envelope', 0, json_object('event_time', event_time), NULL
FROM parsed_events
