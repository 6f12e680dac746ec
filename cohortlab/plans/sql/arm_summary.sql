WITH events AS (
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
    SELECT experiment_id,
           CAST(count(*) FILTER (WHERE variant = 'control') AS BIGINT) AS control_users,
           CAST(count(*) FILTER (WHERE variant = 'control' AND retained_7d = 1) AS BIGINT) AS control_successes,
           CAST(count(*) FILTER (WHERE variant = 'treatment') AS BIGINT) AS treatment_users,
           CAST(count(*) FILTER (WHERE variant = 'treatment' AND retained_7d = 1) AS BIGINT) AS treatment_successes
    FROM readout GROUP BY experiment_id
),
rates AS (
    SELECT *, control_successes / control_users AS pc, treatment_successes / treatment_users AS pt,
           (control_successes + treatment_successes) / (control_users + treatment_users) AS q
    FROM arms
),
tests AS (
    SELECT *, pt - pc AS lift,
           CASE WHEN q > 0 AND q < 1 THEN (pt - pc) / sqrt(q * (1 - q) * (1.0 / treatment_users + 1.0 / control_users)) END AS z
    FROM rates
),
tested AS (SELECT *, (CASE WHEN (abs(z) / sqrt(2.0)) IS NULL THEN NULL WHEN (abs(z) / sqrt(2.0)) = 0 THEN 1.0 WHEN (abs(z) / sqrt(2.0)) > 6 THEN 0.0 ELSE 1.0 - (SELECT sum(exp(-(abs(z) / sqrt(2.0)) * (abs(z) / sqrt(2.0)) + (2 * k + 1) * ln(abs(z) / sqrt(2.0)) - lgamma(k + 1.5))) FROM range(200) AS terms(k)) END) AS p FROM tests)
SELECT experiment_id, control_users, control_successes, treatment_users, treatment_successes FROM arms
