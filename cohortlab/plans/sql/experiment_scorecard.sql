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
tested AS (SELECT *, (CASE WHEN (abs(z) / sqrt(2.0)) IS NULL THEN NULL WHEN (abs(z) / sqrt(2.0)) = 0 THEN 1.0 WHEN (abs(z) / sqrt(2.0)) > 6 THEN 0.0 ELSE 1.0 - (SELECT sum(exp(-(abs(z) / sqrt(2.0)) * (abs(z) / sqrt(2.0)) + (2 * k + 1) * ln(abs(z) / sqrt(2.0)) - lgamma(k + 1.5))) FROM range(200) AS terms(k)) END) AS p FROM tests),
sens AS (
    SELECT *, sqrt(1.0 / control_users + 1.0 / treatment_users) AS s,
           abs(2 * asin(sqrt(pc)) - 2 * asin(sqrt(pc + 0.02))) AS h_plan
    FROM tested
),
sens2 AS (
    SELECT *, 2.8015817870135784 * s AS detectable_h,
           asin(sqrt(pc)) + 2.8015817870135784 * s / 2 AS angle
    FROM sens
),
sensitivity AS (
    SELECT experiment_id, control_users, treatment_users, detectable_h,
           CASE WHEN angle <= pi() / 2 THEN pow(sin(angle), 2) - pc END AS mde_at_observed_n,
           CASE WHEN pc + 0.02 <= 1 THEN
               (CASE WHEN (h_plan / s - 1.9599639845400536) >= 0 THEN 1.0 - 0.5 * (CASE WHEN ((h_plan / s - 1.9599639845400536) / sqrt(2.0)) IS NULL THEN NULL WHEN ((h_plan / s - 1.9599639845400536) / sqrt(2.0)) = 0 THEN 1.0 WHEN ((h_plan / s - 1.9599639845400536) / sqrt(2.0)) > 6 THEN 0.0 ELSE 1.0 - (SELECT sum(exp(-((h_plan / s - 1.9599639845400536) / sqrt(2.0)) * ((h_plan / s - 1.9599639845400536) / sqrt(2.0)) + (2 * k + 1) * ln((h_plan / s - 1.9599639845400536) / sqrt(2.0)) - lgamma(k + 1.5))) FROM range(200) AS terms(k)) END) ELSE 0.5 * (CASE WHEN (-(h_plan / s - 1.9599639845400536) / sqrt(2.0)) IS NULL THEN NULL WHEN (-(h_plan / s - 1.9599639845400536) / sqrt(2.0)) = 0 THEN 1.0 WHEN (-(h_plan / s - 1.9599639845400536) / sqrt(2.0)) > 6 THEN 0.0 ELSE 1.0 - (SELECT sum(exp(-(-(h_plan / s - 1.9599639845400536) / sqrt(2.0)) * (-(h_plan / s - 1.9599639845400536) / sqrt(2.0)) + (2 * k + 1) * ln(-(h_plan / s - 1.9599639845400536) / sqrt(2.0)) - lgamma(k + 1.5))) FROM range(200) AS terms(k)) END) END) + (CASE WHEN (-h_plan / s - 1.9599639845400536) >= 0 THEN 1.0 - 0.5 * (CASE WHEN ((-h_plan / s - 1.9599639845400536) / sqrt(2.0)) IS NULL THEN NULL WHEN ((-h_plan / s - 1.9599639845400536) / sqrt(2.0)) = 0 THEN 1.0 WHEN ((-h_plan / s - 1.9599639845400536) / sqrt(2.0)) > 6 THEN 0.0 ELSE 1.0 - (SELECT sum(exp(-((-h_plan / s - 1.9599639845400536) / sqrt(2.0)) * ((-h_plan / s - 1.9599639845400536) / sqrt(2.0)) + (2 * k + 1) * ln((-h_plan / s - 1.9599639845400536) / sqrt(2.0)) - lgamma(k + 1.5))) FROM range(200) AS terms(k)) END) ELSE 0.5 * (CASE WHEN (-(-h_plan / s - 1.9599639845400536) / sqrt(2.0)) IS NULL THEN NULL WHEN (-(-h_plan / s - 1.9599639845400536) / sqrt(2.0)) = 0 THEN 1.0 WHEN (-(-h_plan / s - 1.9599639845400536) / sqrt(2.0)) > 6 THEN 0.0 ELSE 1.0 - (SELECT sum(exp(-(-(-h_plan / s - 1.9599639845400536) / sqrt(2.0)) * (-(-h_plan / s - 1.9599639845400536) / sqrt(2.0)) + (2 * k + 1) * ln(-(-h_plan / s - 1.9599639845400536) / sqrt(2.0)) - lgamma(k + 1.5))) FROM range(200) AS terms(k)) END) END) END AS power_at_2pp
    FROM sens2
),
g_arms AS (
    SELECT experiment_id,
           count(*) FILTER (WHERE variant = 'control') AS nc,
           count(*) FILTER (WHERE variant = 'control' AND retained_7d = 1) AS sc,
           count(*) FILTER (WHERE variant = 'treatment') AS nt,
           count(*) FILTER (WHERE variant = 'treatment' AND retained_7d = 1) AS st,
           avg(CASE WHEN variant = 'control' THEN CAST(transactions_7d AS DOUBLE) END) AS m1c,
           avg(CASE WHEN variant = 'treatment' THEN CAST(transactions_7d AS DOUBLE) END) AS m1t,
           var_samp(CASE WHEN variant = 'control' THEN CAST(transactions_7d AS DOUBLE) END) AS v1c,
           var_samp(CASE WHEN variant = 'treatment' THEN CAST(transactions_7d AS DOUBLE) END) AS v1t,
           avg(CASE WHEN variant = 'control' THEN CAST(gtv_7d AS DOUBLE) END) AS m2c,
           avg(CASE WHEN variant = 'treatment' THEN CAST(gtv_7d AS DOUBLE) END) AS m2t,
           var_samp(CASE WHEN variant = 'control' THEN CAST(gtv_7d AS DOUBLE) END) AS v2c,
           var_samp(CASE WHEN variant = 'treatment' THEN CAST(gtv_7d AS DOUBLE) END) AS v2t
    FROM readout GROUP BY experiment_id
),
z AS (
    SELECT *, st / nt - sc / nc AS lift, (sc + st) / (nc + nt) AS q,
           CASE WHEN v1t / nt + v1c / nc > 0 THEN (m1t - m1c) / sqrt(v1t / nt + v1c / nc) END AS z1,
           CASE WHEN v2t / nt + v2c / nc > 0 THEN (m2t - m2c) / sqrt(v2t / nt + v2c / nc) END AS z2
    FROM g_arms
),
zz AS (
    SELECT *, CASE WHEN q > 0 AND q < 1 THEN lift / sqrt(q * (1 - q) * (1.0 / nt + 1.0 / nc)) END AS zp
    FROM z
),
p AS (
    SELECT *, (CASE WHEN (abs(zp) / sqrt(2.0)) IS NULL THEN NULL WHEN (abs(zp) / sqrt(2.0)) = 0 THEN 1.0 WHEN (abs(zp) / sqrt(2.0)) > 6 THEN 0.0 ELSE 1.0 - (SELECT sum(exp(-(abs(zp) / sqrt(2.0)) * (abs(zp) / sqrt(2.0)) + (2 * k + 1) * ln(abs(zp) / sqrt(2.0)) - lgamma(k + 1.5))) FROM range(200) AS terms(k)) END) AS p_value,
           coalesce(z1 < 0 AND (CASE WHEN (abs(z1) / sqrt(2.0)) IS NULL THEN NULL WHEN (abs(z1) / sqrt(2.0)) = 0 THEN 1.0 WHEN (abs(z1) / sqrt(2.0)) > 6 THEN 0.0 ELSE 1.0 - (SELECT sum(exp(-(abs(z1) / sqrt(2.0)) * (abs(z1) / sqrt(2.0)) + (2 * k + 1) * ln(abs(z1) / sqrt(2.0)) - lgamma(k + 1.5))) FROM range(200) AS terms(k)) END) < 0.05, false) AS w1,
           coalesce(z2 < 0 AND (CASE WHEN (abs(z2) / sqrt(2.0)) IS NULL THEN NULL WHEN (abs(z2) / sqrt(2.0)) = 0 THEN 1.0 WHEN (abs(z2) / sqrt(2.0)) > 6 THEN 0.0 ELSE 1.0 - (SELECT sum(exp(-(abs(z2) / sqrt(2.0)) * (abs(z2) / sqrt(2.0)) + (2 * k + 1) * ln(abs(z2) / sqrt(2.0)) - lgamma(k + 1.5))) FROM range(200) AS terms(k)) END) < 0.05, false) AS w2
    FROM zz
),
d AS (
    SELECT *, CASE WHEN coalesce(p_value < 0.05, false) AND lift > 0 THEN 'Launch'
                   WHEN coalesce(p_value < 0.05, false) THEN 'Stop' ELSE 'Iterate' END AS base_decision,
           list_sort(list_filter([CASE WHEN w1 THEN 'transactions_7d' END,
                                  CASE WHEN w2 THEN 'gtv_7d' END], lambda x: x IS NOT NULL)) AS worse_guardrails
    FROM p
),
guard AS (
    SELECT experiment_id,
           CASE WHEN len(worse_guardrails) > 0 THEN 'Stop'
                WHEN base_decision = 'Launch' AND lift < 0.01 THEN 'Iterate'
                ELSE base_decision END AS decision
    FROM d
)
SELECT t.experiment_id, t.control_users, t.treatment_users, t.pc AS control_rate, t.pt AS treatment_rate,
       t.lift AS absolute_lift, CASE WHEN t.pc = 0 THEN NULL ELSE t.lift / t.pc END AS relative_lift,
       t.p AS p_value,
       t.lift - 1.9599639845400536 * sqrt(t.pc * (1 - t.pc) / t.control_users + t.pt * (1 - t.pt) / t.treatment_users) AS ci_lower,
       t.lift + 1.9599639845400536 * sqrt(t.pc * (1 - t.pc) / t.control_users + t.pt * (1 - t.pt) / t.treatment_users) AS ci_upper,
       s.mde_at_observed_n, s.power_at_2pp, g.decision
FROM tested t JOIN sensitivity s ON s.experiment_id = t.experiment_id
JOIN guard g ON g.experiment_id = t.experiment_id
