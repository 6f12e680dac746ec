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
mature_flags AS (
    SELECT u.user_id, CAST(date_trunc('month', u.signup_date) AS DATE) AS signup_month,
           u.acquisition_channel, u.platform, u.activated_7d,
           max(CASE WHEN o.event_date BETWEEN u.signup_date + 28 AND u.signup_date + 32 THEN 1 ELSE 0 END) AS r
    FROM users u LEFT JOIN opens o ON o.user_id = u.user_id
    WHERE u.signup_date <= DATE '2025-11-29'
    GROUP BY u.user_id, u.signup_date, u.acquisition_channel, u.platform, u.activated_7d
),
seg AS (
    SELECT signup_month, acquisition_channel, platform, activated_7d,
           CAST(count(*) AS BIGINT) AS users, CAST(sum(r) AS BIGINT) AS retained_users,
           sum(r) / count(*) AS d30_retention
    FROM mature_flags GROUP BY 1, 2, 3, 4
),
lagged AS (
    SELECT *, lag(users) OVER w AS pu, lag(retained_users) OVER w AS pr
    FROM seg
    WINDOW w AS (PARTITION BY acquisition_channel, platform, activated_7d ORDER BY signup_month)
),
diffs AS (
    SELECT *, CAST(retained_users AS HUGEINT) * pu - CAST(pr AS HUGEINT) * users AS num,
              CAST(users AS HUGEINT) * pu AS den
    FROM lagged
)
SELECT signup_month, acquisition_channel, platform, activated_7d, users, retained_users,
       CASE WHEN (users) = 0 THEN NULL ELSE ((20000 * CAST(retained_users AS HUGEINT) + CAST(users AS HUGEINT)) // (2 * CAST(users AS HUGEINT))) / 10000.0 END AS d30_retention,
       CASE WHEN (pu) = 0 THEN NULL ELSE ((20000 * CAST(pr AS HUGEINT) + CAST(pu AS HUGEINT)) // (2 * CAST(pu AS HUGEINT))) / 10000.0 END AS previous_month_retention,
       CASE WHEN pu IS NULL THEN NULL
            ELSE sign(num) * ((20000 * abs(num) + den) // (2 * den)) / 10000.0 END AS mom_change_pp
FROM diffs
ORDER BY signup_month, mom_change_pp NULLS LAST
