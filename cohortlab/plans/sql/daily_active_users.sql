WITH events AS (
    SELECT DISTINCT event_id, user_id, event_ts, CAST(event_ts AS DATE) AS event_date,
           lower(event_name) AS event_name
    FROM app_events
)
SELECT event_date, CAST(count(DISTINCT user_id) AS BIGINT) AS dau
FROM events WHERE event_name = 'app_open' AND user_id IS NOT NULL
GROUP BY event_date
