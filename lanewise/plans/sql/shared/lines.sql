-- Every line of every broker record; kind is its JSON type, or null if it is not JSON.
SELECT *, json_type(if(json_valid(line), line, NULL)) AS kind
FROM (
    SELECT record_id, topic, make_timestamp(epoch_us(ts_ingest)) AS ts_ingest,
        unnest(string_split(body, chr(10))) AS line,
        generate_subscripts(string_split(body, chr(10)), 1)::INTEGER AS line_no
    FROM lane_messages
)
