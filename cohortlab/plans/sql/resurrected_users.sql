WITH lowered AS (
    SELECT DISTINCT user_id, signup_date, lower(acquisition_channel) AS acquisition_channel,
           lower(platform) AS platform, lower(region) AS region, activated_7d
    FROM app_users
),
users AS (
    SELECT * FROM lowered
    WHERE user_id IN (SELECT user_id FROM lowered GROUP BY user_id HAVING count(*) = 1)
),
events AS (
    SELECT DISTINCT event_id, user_id, event_ts, CAST(event_ts AS DATE) AS event_date,
           lower(event_name) AS event_name
    FROM app_events
),
opens AS (
    SELECT DISTINCT user_id, event_date FROM events
    WHERE event_name = 'app_open' AND user_id IS NOT NULL
),
seq AS (
    SELECT o.user_id, o.event_date,
           lag(o.event_date) OVER (PARTITION BY o.user_id ORDER BY o.event_date) AS prev
    FROM opens o JOIN users u ON u.user_id = o.user_id
),
hits AS (
    SELECT user_id, event_date AS d, event_date - prev AS gap FROM seq
    WHERE prev IS NOT NULL AND event_date BETWEEN DATE '2026-01-02' AND DATE '2026-01-15'
      AND event_date - prev > 30
)
SELECT user_id, max(d) AS resurrected_on, CAST(arg_max(gap, d) AS INTEGER) AS gap_days
FROM hits GROUP BY user_id
