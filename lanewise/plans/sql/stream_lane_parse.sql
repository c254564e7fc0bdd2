SELECT * FROM {{lane_ingest}} WHERE source = 'mongodb_cdc'
