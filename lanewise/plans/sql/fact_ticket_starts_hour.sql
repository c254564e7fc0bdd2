SELECT * FROM {{ticket_starts}}
