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
flags AS (
    SELECT u.user_id, CAST(date_trunc('month', u.signup_date) AS DATE) AS m,
           u.acquisition_channel, u.platform,
           max(CASE WHEN o.event_date = u.signup_date + 1 THEN 1 ELSE 0 END) AS f1,
           max(CASE WHEN o.event_date = u.signup_date + 7 THEN 1 ELSE 0 END) AS f7,
           max(CASE WHEN o.event_date = u.signup_date + 14 THEN 1 ELSE 0 END) AS f14,
           max(CASE WHEN o.event_date = u.signup_date + 30 THEN 1 ELSE 0 END) AS f30,
           max(CASE WHEN o.event_date = u.signup_date + 60 THEN 1 ELSE 0 END) AS f60
    FROM users u LEFT JOIN opens o ON o.user_id = u.user_id
    GROUP BY u.user_id, u.signup_date, u.acquisition_channel, u.platform
),
g AS (
    SELECT m, acquisition_channel, platform, count(*) AS n,
           sum(f1) AS s1, sum(f7) AS s7, sum(f14) AS s14, sum(f30) AS s30, sum(f60) AS s60
    FROM flags GROUP BY 1, 2, 3
),
cells AS (
    SELECT g.*, d.day_offset,
           CASE d.day_offset WHEN 1 THEN s1 WHEN 7 THEN s7 WHEN 14 THEN s14 WHEN 30 THEN s30 ELSE s60 END AS s,
           (m IS NOT NULL AND last_day(m) + d.day_offset <= DATE '2026-03-30') AS observable
    FROM g CROSS JOIN (VALUES (1), (7), (14), (30), (60)) AS d(day_offset)
)
SELECT m AS signup_month, acquisition_channel, platform, CAST(day_offset AS INTEGER) AS day_offset,
       CAST(n AS BIGINT) AS cohort_users,
       CAST(CASE WHEN observable THEN s END AS BIGINT) AS retained_users,
       CASE WHEN observable THEN CASE WHEN (n) = 0 THEN NULL ELSE ((20000 * CAST(s AS HUGEINT) + CAST(n AS HUGEINT)) // (2 * CAST(n AS HUGEINT))) / 10000.0 END END AS retention
FROM cells
