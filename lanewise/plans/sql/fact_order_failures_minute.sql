SELECT * FROM {{order_failures}}
