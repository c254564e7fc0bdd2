SELECT ticket_id, count(DISTINCT comment_id) AS comments, count(DISTINCT author) AS authors,
    max(ts_event) AS last_comment_ts
FROM {{mentions}}
GROUP BY ALL
