WITH events AS (
    SELECT DISTINCT event_id, user_id, event_ts, CAST(event_ts AS DATE) AS event_date,
           lower(event_name) AS event_name
    FROM app_events
),
opens AS (
    SELECT DISTINCT user_id, event_date FROM events
    WHERE event_name = 'app_open' AND user_id IS NOT NULL
),
cal AS (
    SELECT CAST(d AS DATE) AS activity_date
    FROM generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2026-03-30', INTERVAL 1 DAY) AS t(d)
)
SELECT c.activity_date,
       CAST(count(DISTINCT CASE WHEN o.event_date = c.activity_date THEN o.user_id END) AS BIGINT) AS dau,
       CAST(count(DISTINCT CASE WHEN o.event_date >= c.activity_date - 6 THEN o.user_id END) AS BIGINT) AS wau,
       CAST(count(DISTINCT o.user_id) AS BIGINT) AS mau
FROM cal c
LEFT JOIN opens o ON o.event_date BETWEEN c.activity_date - 29 AND c.activity_date
GROUP BY c.activity_date
