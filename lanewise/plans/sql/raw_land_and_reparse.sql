SELECT * EXCLUDE (stated) FROM {{lane_events}}
