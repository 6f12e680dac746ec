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
    SELECT *, lag(signup_month) OVER w AS previous_month, lag(users) OVER w AS previous_users,
           lag(retained_users) OVER w AS previous_retained
    FROM seg
    WINDOW w AS (PARTITION BY acquisition_channel, platform, activated_7d ORDER BY signup_month)
),
tested AS (
    SELECT *, retained_users / users - previous_retained / previous_users AS change,
           (retained_users + previous_retained) / (users + previous_users) AS q
    FROM lagged WHERE previous_month IS NOT NULL
),
z AS (
    SELECT *, CASE WHEN q > 0 AND q < 1 THEN
                   (retained_users / users - previous_retained / previous_users)
                   / sqrt(q * (1 - q) * (1.0 / users + 1.0 / previous_users)) END AS z_stat
    FROM tested
),
p AS (SELECT *, (CASE WHEN (abs(z_stat) / sqrt(2.0)) IS NULL THEN NULL WHEN (abs(z_stat) / sqrt(2.0)) = 0 THEN 1.0 WHEN (abs(z_stat) / sqrt(2.0)) > 6 THEN 0.0 ELSE 1.0 - (SELECT sum(exp(-(abs(z_stat) / sqrt(2.0)) * (abs(z_stat) / sqrt(2.0)) + (2 * k + 1) * ln(abs(z_stat) / sqrt(2.0)) - lgamma(k + 1.5))) FROM range(200) AS terms(k)) END) AS p_value FROM z)
SELECT signup_month, acquisition_channel, platform, activated_7d, users, retained_users,
       previous_month, previous_users, previous_retained, change, z_stat, p_value,
       coalesce(p_value < 0.05 AND change <= -0.02, false) AS alert
FROM p
