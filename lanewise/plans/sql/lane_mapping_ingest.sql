WITH bodies AS (
    SELECT *, if(json_valid(body), body, NULL)::JSON AS document,
        [coalesce(list_aggregate(['/' || replace(replace(name, '~', '~0'), '/', '~1') FOR name IN path], 'string_agg', ''), '')
            FOR path IN [items_path, ts_event_path, ns_path, event_id_path, severity_path, op_path, status_path,
                message_path, service_path, host_path, pod_path]] AS pointers
    FROM vendor_messages JOIN lane_mappings USING (topic)
),
items AS (
    SELECT *, unnest(listed) AS item, generate_subscripts(listed, 1)::INTEGER AS item_no
    FROM (
        SELECT *,
            CASE
                WHEN len(items_path) = 0 THEN [document]
                WHEN json_type(document, pointers[1]) = 'ARRAY' THEN json_extract(document, pointers[1])::JSON[]
            END AS listed
        FROM bodies WHERE json_type(document) = 'OBJECT'
    )
),
events AS (
    SELECT *,
        [CASE
            WHEN json_type(item, pointer) = 'VARCHAR' OR regexp_full_match(json_extract_string(item, pointer), '-?\d+')
            THEN json_extract_string(item, pointer) ELSE ''
        END FOR pointer IN pointers[2:]] AS found,
        regexp_replace(trim(found[1], ' '), '^(\d{10})\d{3}$', '\1') AS told,
        make_timestamp(epoch_us(ts_ingest)) AS arrived
    FROM items WHERE json_type(item) = 'OBJECT'
)
SELECT record_id, item_no, coalesce({{stated_time}}, arrived) AS ts_event, arrived AS ts_ingest, lane AS source,
    event_type, found[2] AS ns, found[3] AS event_id, lower(found[4]) AS severity,
    CASE
        WHEN list_contains(create_words, found[5]) THEN 'c'
        WHEN list_contains(update_words, found[5]) THEN 'u'
        WHEN list_contains(delete_words, found[5]) THEN 'd'
        ELSE ''
    END AS op,
    found[6] AS status, found[7] AS message, found[8] AS service, found[9] AS host, found[10] AS pod
FROM events
