SELECT * FROM {{counts}}
