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
txns AS (
    SELECT DISTINCT transaction_id, user_id, transaction_ts,
           CAST(transaction_ts AS DATE) AS transaction_date, amount, lower(status) AS status
    FROM app_transactions
),
asg_rows AS (
    SELECT DISTINCT user_id, experiment_id, variant, assigned_at FROM experiment_assignments
),
asg AS (
    SELECT r.* FROM asg_rows r
    JOIN (SELECT user_id, experiment_id FROM asg_rows GROUP BY 1, 2 HAVING count(*) = 1) k
      ON k.user_id = r.user_id AND k.experiment_id = r.experiment_id
),
act AS (
    SELECT a.user_id, a.experiment_id,
           max(CASE WHEN e.event_name = 'app_open' THEN 1 ELSE 0 END) AS retained_7d,
           count(DISTINCT e.event_date) AS active_days_7d
    FROM asg a JOIN events e
      ON e.user_id = a.user_id AND e.event_ts > a.assigned_at
     AND e.event_ts <= a.assigned_at + INTERVAL 7 DAY
    GROUP BY 1, 2
),
pay AS (
    SELECT a.user_id, a.experiment_id, count(*) AS transactions_7d, sum(t.amount) AS gtv_7d
    FROM asg a JOIN txns t
      ON t.user_id = a.user_id AND t.status = 'completed' AND t.transaction_ts > a.assigned_at
     AND t.transaction_ts <= a.assigned_at + INTERVAL 7 DAY
    GROUP BY 1, 2
),
readout AS (
    SELECT a.user_id, a.experiment_id, a.variant, a.assigned_at,
           CAST(coalesce(x.retained_7d, 0) AS INTEGER) AS retained_7d,
           CAST(coalesce(x.active_days_7d, 0) AS BIGINT) AS active_days_7d,
           CAST(coalesce(p.transactions_7d, 0) AS BIGINT) AS transactions_7d,
           CAST(coalesce(p.gtv_7d, 0) AS DECIMAL(38, 2)) AS gtv_7d
    FROM asg a
    LEFT JOIN act x ON x.user_id = a.user_id AND x.experiment_id = a.experiment_id
    LEFT JOIN pay p ON p.user_id = a.user_id AND p.experiment_id = a.experiment_id
),
arms AS (
    SELECT r.experiment_id, u.acquisition_channel, u.platform,
           CAST(count(*) FILTER (WHERE r.variant = 'control') AS BIGINT) AS control_users,
           count(*) FILTER (WHERE r.variant = 'control' AND r.retained_7d = 1) AS sc,
           CAST(count(*) FILTER (WHERE r.variant = 'treatment') AS BIGINT) AS treatment_users,
           count(*) FILTER (WHERE r.variant = 'treatment' AND r.retained_7d = 1) AS st
    FROM readout r JOIN users u ON u.user_id = r.user_id
    GROUP BY 1, 2, 3
),
rates AS (
    SELECT *, CASE WHEN control_users > 0 THEN sc / control_users END AS control_rate,
           CASE WHEN treatment_users > 0 THEN st / treatment_users END AS treatment_rate,
           (sc + st) / (control_users + treatment_users) AS q
    FROM arms
),
z AS (
    SELECT *, treatment_rate - control_rate AS absolute_lift,
           CASE WHEN q > 0 AND q < 1 AND control_users > 0 AND treatment_users > 0 THEN
               (treatment_rate - control_rate) / sqrt(q * (1 - q) * (1.0 / treatment_users + 1.0 / control_users))
           END AS z_stat
    FROM rates
),
p AS (SELECT *, (CASE WHEN (abs(z_stat) / sqrt(2.0)) IS NULL THEN NULL WHEN (abs(z_stat) / sqrt(2.0)) = 0 THEN 1.0 WHEN (abs(z_stat) / sqrt(2.0)) > 6 THEN 0.0 ELSE 1.0 - (SELECT sum(exp(-(abs(z_stat) / sqrt(2.0)) * (abs(z_stat) / sqrt(2.0)) + (2 * k + 1) * ln(abs(z_stat) / sqrt(2.0)) - lgamma(k + 1.5))) FROM range(200) AS terms(k)) END) AS p_value FROM z)
SELECT experiment_id, acquisition_channel, platform, control_users, treatment_users,
       control_rate, treatment_rate, absolute_lift, z_stat, p_value,
       CASE WHEN coalesce(p_value < 0.05, false) AND absolute_lift > 0 THEN 'Launch'
            WHEN coalesce(p_value < 0.05, false) THEN 'Stop' ELSE 'Iterate' END AS decision
FROM p
