-- with: documents, field_keys
-- The first usable value of each field, read in every way a field can be read.
WITH sent AS (
    SELECT row_no, documents.entity, element_no, field, source_key,
           json_extract_string(doc, '$.' || source_key) AS sent,
           json_type(doc, '$.' || source_key) AS sent_type
    FROM documents JOIN field_keys ON field_keys.entity = shape
    WHERE sent_type IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') AND sent <> ''
    QUALIFY row_number() OVER (
        PARTITION BY row_no, documents.entity, element_no, field ORDER BY priority) = 1
), split AS (
    SELECT *, regexp_extract(
        sent,
        '^(\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d)'
        || '(?:[T ]((?:[01]\d|2[0-3]):\d\d)(:[0-5]\d(?:\.\d{1,6})?)?(Z|[+-]\d\d:\d\d)?)?$',
        ['day', 'clock', 'seconds', 'zone']) AS part
    FROM sent
)
SELECT row_no, entity, element_no, field, sent,
       CASE WHEN entity <> 'order' OR source_key <> 'state'
              OR lower(trim(sent, ' ')) IN ('created', 'paid', 'shipped', 'delivered', 'cancelled')
            THEN lower(trim(sent, ' ')) END AS as_status,
       CASE WHEN sent_type <> 'VARCHAR' OR regexp_full_match(sent, '-?\d+(\.\d+)?')
            THEN try_cast(sent AS DOUBLE) END AS as_number,
       CASE WHEN regexp_full_match(sent, '\d{1,10}') THEN to_timestamp(sent::BIGINT)
            WHEN part.day >= '0001' THEN try_cast(
                replace(part.day, '/', '-') || ' ' || coalesce(nullif(part.clock, ''), '00:00')
                || coalesce(nullif(part.seconds, ''), ':00') || coalesce(nullif(part.zone, ''), 'Z')
                AS TIMESTAMPTZ) END AS as_time
FROM split
