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
),
r AS (
    SELECT c.activity_date,
           count(DISTINCT CASE WHEN o.event_date = c.activity_date THEN o.user_id END) AS dau,
           count(DISTINCT o.user_id) AS mau
    FROM cal c
    LEFT JOIN opens o ON o.event_date BETWEEN c.activity_date - 29 AND c.activity_date
    GROUP BY c.activity_date
)
SELECT activity_date, CAST(dau AS BIGINT) AS dau, CAST(mau AS BIGINT) AS mau,
       CASE WHEN (mau) = 0 THEN NULL ELSE ((20000 * CAST(dau AS HUGEINT) + CAST(mau AS HUGEINT)) // (2 * CAST(mau AS HUGEINT))) / 10000.0 END AS stickiness
FROM r
