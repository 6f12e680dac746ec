WITH events AS (
    SELECT DISTINCT event_id, user_id, event_ts, CAST(event_ts AS DATE) AS event_date,
           lower(event_name) AS event_name
    FROM app_events
)
SELECT event_id, user_id, event_ts, event_date, event_name FROM events
