"""Independent SQL statements of what the jobs return, for DuckDB over the same tables.

Each constant states one job's result in plain SQL over views named after the
tables (``card_txns``, ``risk_scores``, ...). Tests run both and compare. The
shared ``WITH`` prefix defines the current rows and one run's scored rows.
"""

from __future__ import annotations

CURRENT_CTE = """
cur AS (
  SELECT txn_id, user_id, amount, "timestamp", merchant_category, merchant_name, card_type, location,
         is_fraud, ingested_at
  FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1
),
run AS (
  SELECT * FROM risk_scores WHERE run_id = 'run_20260529_logreg'
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY predicted_fraud) = 1
),
scored AS (
  SELECT c.*, r.predicted_fraud, r.probability, r.decision_value, r.is_test,
         coalesce(r.probability, CAST(r.predicted_fraud AS DOUBLE), 0.0) AS risk_score
  FROM cur c JOIN run r ON c.txn_id = r.txn_id
)
"""

BAND = """CASE WHEN {s} >= 0.8 THEN 'Very High' WHEN {s} >= 0.6 THEN 'High' WHEN {s} >= 0.4 THEN 'Medium'
     WHEN {s} >= 0.2 THEN 'Low' ELSE 'Very Low' END"""

DASHBOARD_FILTER = """
SELECT txn_id, user_id, amount, "timestamp", merchant_category, merchant_name, card_type, location, is_fraud,
       ingested_at, predicted_fraud, risk_score
FROM scored WHERE "timestamp" IS NOT NULL AND amount IS NOT NULL
"""

FILTER_DOMAINS = """
SELECT min(CAST("timestamp" AS DATE)) AS min_date, max(CAST("timestamp" AS DATE)) AS max_date,
       min(amount) AS min_amount, max(amount) AS max_amount,
       (SELECT list(DISTINCT merchant_category ORDER BY merchant_category) FROM cur
        WHERE merchant_category IS NOT NULL) AS categories,
       count(DISTINCT user_id) AS user_count
FROM cur
"""

FLAGGED_TRANSACTIONS = """
SELECT txn_id, user_id, amount, merchant_category, "timestamp", risk_score FROM scored WHERE predicted_fraud = 1
"""

KPI_SUMMARY = """
SELECT count(*) AS total_transactions, avg(amount) AS avg_amount, coalesce(sum(amount), 0.0) AS total_amount,
       count(*) FILTER (WHERE predicted_fraud = 1) AS flagged_count,
       100.0 * count(*) FILTER (WHERE predicted_fraud = 1) / nullif(count(*), 0) AS flagged_pct
FROM scored
"""

FRAUD_OVERVIEW = """
SELECT is_fraud, CASE is_fraud WHEN 0 THEN 'Normal' WHEN 1 THEN 'Fraud' END AS label,
       count(*) AS transaction_count, count(*) / sum(count(*)) OVER () AS share
FROM cur WHERE is_fraud IS NOT NULL GROUP BY is_fraud
"""

DAILY_VOLUME = """
SELECT CAST("timestamp" AS DATE) AS txn_date, count(*) AS transaction_count,
       coalesce(sum(amount), 0.0) AS total_amount
FROM cur WHERE "timestamp" IS NOT NULL GROUP BY 1
"""

DAILY_FRAUD = """
SELECT CAST("timestamp" AS DATE) AS txn_date, count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
       count(is_fraud) AS total_count,
       100.0 * count(*) FILTER (WHERE is_fraud = 1) / nullif(count(is_fraud), 0) AS fraud_rate_pct
FROM cur WHERE "timestamp" IS NOT NULL GROUP BY 1
"""

HOURLY_FRAUD = """
SELECT CAST(hour("timestamp") AS INTEGER) AS hour, count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
       count(is_fraud) AS total_count,
       100.0 * count(*) FILTER (WHERE is_fraud = 1) / nullif(count(is_fraud), 0) AS fraud_rate_pct
FROM cur WHERE "timestamp" IS NOT NULL GROUP BY 1
"""

CATEGORY_FRAUD = """
SELECT merchant_category, count(*) FILTER (WHERE is_fraud = 1) AS fraud_count, count(is_fraud) AS total_count,
       100.0 * count(*) FILTER (WHERE is_fraud = 1) / nullif(count(is_fraud), 0) AS fraud_rate_pct
FROM cur WHERE merchant_category IS NOT NULL GROUP BY 1
"""

CATEGORY_SUMMARY = """
SELECT merchant_category, count(amount) AS transaction_count, coalesce(sum(amount), 0.0) AS total_amount,
       avg(amount) AS avg_amount, count(*) FILTER (WHERE predicted_fraud = 1) AS flagged_count,
       count(*) FILTER (WHERE predicted_fraud = 1) / nullif(count(predicted_fraud), 0) AS flagged_rate
FROM scored WHERE merchant_category IS NOT NULL GROUP BY 1
"""

_BINNED = """
bounds AS (SELECT min(amount) AS lo, max(amount) AS hi FROM cur),
binned AS (
  SELECT c.*, CASE WHEN b.lo = b.hi THEN 2 ELSE
           CAST((b.lo + 1 * ((b.hi - b.lo) / 5) < amount) AS INTEGER)
         + CAST((b.lo + 2 * ((b.hi - b.lo) / 5) < amount) AS INTEGER)
         + CAST((b.lo + 3 * ((b.hi - b.lo) / 5) < amount) AS INTEGER)
         + CAST((b.lo + 4 * ((b.hi - b.lo) / 5) < amount) AS INTEGER) END AS amount_bin
  FROM cur c, bounds b WHERE c.amount IS NOT NULL
)
"""

FRAUD_BY_AMOUNT_BIN = """
SELECT CAST(g.b AS INTEGER) AS amount_bin,
       ['Very Low', 'Low', 'Medium', 'High', 'Very High'][g.b + 1] AS bin_label,
       coalesce(count(x.is_fraud), 0) AS transaction_count,
       coalesce(count(*) FILTER (WHERE x.is_fraud = 1), 0) AS fraud_count,
       100.0 * count(*) FILTER (WHERE x.is_fraud = 1) / nullif(count(x.is_fraud), 0) AS fraud_rate_pct
FROM range(5) g(b) LEFT JOIN binned x ON x.amount_bin = g.b
GROUP BY g.b
"""

CATEGORY_AMOUNT_HEATMAP = """
SELECT c.merchant_category, CAST(g.b AS INTEGER) AS amount_bin, avg(x.is_fraud) AS fraud_rate
FROM (SELECT DISTINCT merchant_category FROM binned WHERE merchant_category IS NOT NULL) c
CROSS JOIN range(5) g(b)
LEFT JOIN binned x ON x.merchant_category = c.merchant_category AND x.amount_bin = g.b
GROUP BY 1, 2
"""

RISK_HEATMAP = """
SELECT merchant_category AS y_value, CAST(hour("timestamp") AS VARCHAR) AS x_value,
       count(*) AS transaction_count, avg(is_fraud) AS fraud_rate
FROM cur WHERE is_fraud IS NOT NULL AND merchant_category IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 5
"""

AMOUNT_HISTOGRAM = """
SELECT is_fraud, bin, lo + bin * ((hi - lo) / 50.0) AS bin_lo, lo + bin * ((hi - lo) / 50.0) + (hi - lo) / 50.0 AS bin_hi,
       count(*) AS transaction_count
FROM (
  SELECT c.is_fraud, b.lo, b.hi,
         CASE WHEN b.lo = b.hi THEN 0 ELSE least(CAST(floor((c.amount - b.lo) / ((b.hi - b.lo) / 50.0)) AS INTEGER), 49) END AS bin
  FROM cur c, (SELECT min(amount) AS lo, max(amount) AS hi FROM cur) b WHERE c.amount IS NOT NULL
) GROUP BY is_fraud, bin, lo, hi
"""

RISK_HISTOGRAM = """
SELECT CAST(g.k AS INTEGER) AS bin, g.k / 20.0 AS bin_lo, (g.k + 1) / 20.0 AS bin_hi,
       count(s.risk_score) AS transaction_count, count(*) FILTER (WHERE s.risk_score >= 0.8) AS high_count
FROM range(20) g(k)
LEFT JOIN scored s ON g.k = least(greatest(
    CASE WHEN s.risk_score >= (floor(s.risk_score * 20) + 1) / 20.0 THEN floor(s.risk_score * 20) + 1
         WHEN s.risk_score < floor(s.risk_score * 20) / 20.0 THEN floor(s.risk_score * 20) - 1
         ELSE floor(s.risk_score * 20) END, 0), 19)
GROUP BY g.k
"""

RECENT_ALERTS = """
SELECT txn_id, user_id, amount, merchant_category, "timestamp", risk_score
FROM scored WHERE predicted_fraud = 1 AND "timestamp" > TIMESTAMP '2026-05-20 12:00:00' - INTERVAL 60 MINUTE
"""

THRESHOLD_ALERTS = """
SELECT c.txn_id, c.user_id, c.amount, r.risk_score,
       CASE WHEN r.risk_score >= 0.5 AND c.amount >= 1000 THEN 'score_and_amount'
            WHEN r.risk_score >= 0.5 THEN 'score' ELSE 'amount' END AS reason
FROM cur c
LEFT JOIN (SELECT txn_id, coalesce(probability, CAST(predicted_fraud AS DOUBLE), 0.0) AS risk_score FROM run) r
  ON c.txn_id = r.txn_id
WHERE r.risk_score >= 0.5 OR c.amount >= 1000
"""

RULE_RISK_LEVELS = """
SELECT l.level AS risk_level, count(c.txn_id) AS transaction_count
FROM (VALUES ('High'), ('Medium'), ('Low')) l(level)
LEFT JOIN (SELECT txn_id, CASE WHEN is_fraud = 1 THEN 'High' WHEN amount > 500 THEN 'Medium' ELSE 'Low' END AS lvl
           FROM cur) c ON c.lvl = l.level
GROUP BY l.level
"""

ATTACH_SCORES = """
SELECT txn_id, predicted_fraud, risk_score, """ + BAND.format(s="risk_score") + """ AS risk_category FROM scored
"""

RISK_OVERVIEW = """
SELECT avg(risk_score) AS avg_risk_score, count(*) FILTER (WHERE predicted_fraud = 1) AS flagged_count,
       100.0 * count(*) FILTER (WHERE predicted_fraud = 1) / nullif(count(*), 0) AS flagged_pct,
       coalesce(sum(amount) FILTER (WHERE predicted_fraud = 1), 0.0) AS flagged_amount,
       count(DISTINCT user_id) FILTER (WHERE predicted_fraud = 1) AS flagged_users
FROM scored
"""

RISK_DISTRIBUTION = """
SELECT """ + BAND.format(s="risk_score") + """ AS risk_category, count(*) AS transaction_count FROM scored GROUP BY 1
"""

RISK_BY_CATEGORY = """
SELECT merchant_category, avg(risk_score) AS avg_risk_score, count(*) AS transaction_count
FROM scored WHERE merchant_category IS NOT NULL GROUP BY 1
"""

RISK_BY_HOUR = """
SELECT CAST(hour("timestamp") AS INTEGER) AS hour, avg(risk_score) AS avg_risk_score, count(*) AS transaction_count
FROM scored WHERE "timestamp" IS NOT NULL GROUP BY 1
"""

RISK_BY_WEEKDAY = """
SELECT CAST(isodow("timestamp") - 1 AS INTEGER) AS day_of_week, dayname("timestamp") AS day_name,
       avg(risk_score) AS avg_risk_score, count(*) AS transaction_count
FROM scored WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""

_PROFILES = """
profiles AS (
  SELECT user_id, avg(risk_score) AS avg_risk, max(risk_score) AS max_risk, count(*) AS transaction_count,
         coalesce(sum(amount), 0.0) AS total_amount, avg(amount) AS avg_amount, max(amount) AS max_amount,
         count(*) FILTER (WHERE predicted_fraud = 1) AS fraud_count
  FROM scored WHERE user_id IS NOT NULL GROUP BY user_id
)
"""

USER_RISK_PROFILES = """
SELECT *, """ + BAND.format(s="avg_risk") + """ AS risk_level FROM profiles
"""

USER_RISK_DISTRIBUTION = """
SELECT """ + BAND.format(s="avg_risk") + """ AS risk_level, count(*) AS user_count FROM profiles GROUP BY 1
"""

TOP_RISKY_USERS = """
SELECT CAST(row_number() OVER (ORDER BY avg_risk DESC, user_id) AS INTEGER) AS rank, user_id, avg_risk, max_risk,
       transaction_count, total_amount, avg_amount, max_amount, fraud_count,
       """ + BAND.format(s="avg_risk") + """ AS risk_level
FROM profiles ORDER BY avg_risk DESC, user_id LIMIT 20
"""

SEARCH_USERS = """
SELECT txn_id, user_id, amount, "timestamp", risk_score FROM scored WHERE regexp_matches(user_id, 'user_0+1', 'i')
"""

TOP_TRANSACTIONS = """
SELECT CAST(row_number() OVER (ORDER BY risk_score DESC NULLS LAST, txn_id) AS INTEGER) AS rank, txn_id, user_id,
       amount, "timestamp", merchant_category, risk_score, predicted_fraud
FROM scored WHERE risk_score >= 0 ORDER BY risk_score DESC NULLS LAST, txn_id LIMIT 50
"""

USER_FEATURES = """
SELECT user_id, count(amount) AS transaction_count, coalesce(sum(amount), 0.0) AS total_amount,
       avg(amount) AS avg_amount, CASE WHEN count(amount) = 1 THEN 0.0 ELSE stddev_samp(amount) END AS amount_std,
       min(amount) AS min_amount, max(amount) AS max_amount, count(DISTINCT merchant_category) AS unique_merchants,
       CAST((epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) // 86400000000 AS INTEGER) AS activity_days,
       max(amount) - min(amount) AS amount_range,
       count(amount) / (CAST((epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) // 86400000000 AS INTEGER) + 1) AS avg_transactions_per_day
FROM cur WHERE user_id IS NOT NULL GROUP BY user_id
"""

USER_FRAUD_STATS = """
SELECT user_id, count(amount) AS transaction_count, coalesce(sum(amount), 0.0) AS total_amount,
       avg(amount) AS avg_amount, stddev_samp(amount) AS amount_std,
       count(*) FILTER (WHERE is_fraud = 1) AS fraud_count, avg(is_fraud) AS fraud_rate
FROM cur WHERE user_id IS NOT NULL GROUP BY user_id
"""

USER_ACTIVITY_HISTOGRAM = """
SELECT bin, lo + bin * ((hi - lo) / 20.0) AS bin_lo, lo + bin * ((hi - lo) / 20.0) + (hi - lo) / 20.0 AS bin_hi,
       count(*) AS user_count
FROM (
  SELECT u.c, b.lo, b.hi,
         CASE WHEN b.lo = b.hi THEN 0 ELSE least(CAST(floor((u.c - b.lo) / ((b.hi - b.lo) / 20.0)) AS INTEGER), 19) END AS bin
  FROM (SELECT user_id, count(amount) AS c FROM cur WHERE user_id IS NOT NULL GROUP BY user_id) u,
       (SELECT min(c) AS lo, max(c) AS hi FROM (SELECT count(amount) AS c FROM cur WHERE user_id IS NOT NULL GROUP BY user_id)) b
) GROUP BY bin, lo, hi
"""

_PER_USER = """
per_user AS (
  SELECT user_id, count(amount) AS transaction_count, count(*) FILTER (WHERE is_fraud = 1) AS fraud_count
  FROM cur WHERE user_id IS NOT NULL GROUP BY user_id
)
"""

TOP_USERS = """
SELECT * FROM (
  SELECT 'transaction_count' AS metric,
         CAST(row_number() OVER (ORDER BY transaction_count DESC, user_id) AS INTEGER) AS rank,
         user_id, transaction_count AS value FROM per_user
) WHERE rank <= 10
UNION ALL
SELECT * FROM (
  SELECT 'fraud_count' AS metric, CAST(row_number() OVER (ORDER BY fraud_count DESC, user_id) AS INTEGER) AS rank,
         user_id, fraud_count AS value FROM per_user
) WHERE rank <= 10
"""

USER_DRILLDOWN = """
SELECT user_id, count(*) AS transaction_count, coalesce(sum(amount), 0.0) AS total_amount,
       count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
       100.0 * count(*) FILTER (WHERE is_fraud = 1) / count(*) AS fraud_rate_pct
FROM cur WHERE user_id = 'user_000000000' GROUP BY user_id
"""

PREVIEW_TRANSACTIONS = """
SELECT * FROM cur ORDER BY txn_id LIMIT 10
"""

FIND_TRANSACTION = """
SELECT txn_id, user_id, amount, is_fraud, CASE WHEN is_fraud = 1 THEN 'block' ELSE 'approve' END AS advice
FROM cur WHERE contains(lower(CAST(txn_id AS VARCHAR)), '0042') ORDER BY txn_id LIMIT 1
"""

EXECUTIVE_SUMMARY = """
SELECT count(*) AS total_transactions, sum(amount) AS total_volume,
       count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
       coalesce(sum(amount) FILTER (WHERE is_fraud = 1), 0.0) AS fraud_amount,
       100.0 * count(*) FILTER (WHERE is_fraud = 1) / nullif(count(*), 0) AS fraud_rate_pct,
       avg(amount) FILTER (WHERE is_fraud = 1) AS avg_fraud_amount,
       avg(amount) FILTER (WHERE is_fraud = 0) AS avg_normal_amount,
       CASE WHEN avg(amount) FILTER (WHERE is_fraud = 1) > avg(amount) FILTER (WHERE is_fraud = 0)
            THEN avg(amount) FILTER (WHERE is_fraud = 1) / avg(amount) FILTER (WHERE is_fraud = 0) END AS amount_ratio,
       100.0 * coalesce(sum(amount) FILTER (WHERE is_fraud = 1), 0.0) / nullif(sum(amount), 0) AS fraud_volume_share_pct
FROM cur
"""

PEAK_RISK = """
SELECT * FROM (
  SELECT 'merchant_category' AS dimension, merchant_category AS peak_value, 100.0 * avg(is_fraud) AS fraud_rate_pct
  FROM cur WHERE merchant_category IS NOT NULL GROUP BY merchant_category HAVING avg(is_fraud) IS NOT NULL
  ORDER BY avg(is_fraud) DESC, merchant_category LIMIT 1
)
UNION ALL
SELECT * FROM (
  SELECT 'hour' AS dimension, CAST(hour("timestamp") AS VARCHAR) AS peak_value, 100.0 * avg(is_fraud) AS fraud_rate_pct
  FROM cur WHERE "timestamp" IS NOT NULL GROUP BY hour("timestamp") HAVING avg(is_fraud) IS NOT NULL
  ORDER BY avg(is_fraud) DESC, hour("timestamp") LIMIT 1
)
"""

DESCRIBE_AMOUNT = """
SELECT count(amount) AS count, avg(amount) AS mean, stddev_samp(amount) AS std, min(amount) AS min,
       quantile_cont(amount, 0.25) AS q25, quantile_cont(amount, 0.5) AS median,
       quantile_cont(amount, 0.75) AS q75, max(amount) AS max
FROM cur
"""

DESCRIBE_AMOUNT_BY_FRAUD = """
SELECT predicted_fraud, count(amount) AS count, avg(amount) AS mean, stddev_samp(amount) AS std, min(amount) AS min,
       quantile_cont(amount, 0.25) AS q25, quantile_cont(amount, 0.5) AS median,
       quantile_cont(amount, 0.75) AS q75, max(amount) AS max
FROM scored WHERE predicted_fraud IS NOT NULL AND amount IS NOT NULL GROUP BY predicted_fraud
"""

_CORR_VALUES = """
vals AS (
  SELECT CAST(amount AS DOUBLE) AS amount, CAST(is_fraud AS DOUBLE) AS is_fraud,
         CAST(hour("timestamp") AS DOUBLE) AS hour, CAST(isodow("timestamp") - 1 AS DOUBLE) AS day_of_week,
         CAST(month("timestamp") AS DOUBLE) AS month
  FROM cur
)
"""

_CORR_NAMES = ["amount", "is_fraud", "hour", "day_of_week", "month"]


def _corr_pair(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    if a == b:
        value = f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND var_pop({a}) FILTER (WHERE {both}) > 0 THEN 1.0 END"
    else:
        value = (
            f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND var_pop({a}) FILTER (WHERE {both}) > 0 "
            f"AND var_pop({b}) FILTER (WHERE {both}) > 0 THEN corr({b}, {a}) FILTER (WHERE {both}) END"
        )
    return f"SELECT '{a}' AS col_a, '{b}' AS col_b, {value} AS corr FROM vals"


CORRELATION_MATRIX = "\nUNION ALL\n".join(_corr_pair(a, b) for a in _CORR_NAMES for b in _CORR_NAMES)

_DAILY = """
daily AS (
  SELECT CAST("timestamp" AS DATE) AS txn_date, count(amount) AS transaction_count,
         coalesce(sum(amount), 0.0) AS total_amount, avg(amount) AS avg_amount,
         count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
         count(*) FILTER (WHERE is_fraud = 1) / nullif(count(amount), 0) AS fraud_rate
  FROM cur WHERE "timestamp" IS NOT NULL GROUP BY 1
)
"""

DAILY_STATS = """
SELECT * FROM daily
"""

DESCRIBE_DAILY_STATS = """
SELECT metric, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM (UNPIVOT (SELECT CAST(transaction_count AS DOUBLE) AS transaction_count, total_amount, avg_amount,
                      CAST(fraud_count AS DOUBLE) AS fraud_count, fraud_rate FROM daily)
      ON transaction_count, total_amount, avg_amount, fraud_count, fraud_rate INTO NAME metric VALUE value)
WHERE value IS NOT NULL GROUP BY metric
"""

HOURLY_STATS = """
SELECT CAST(hour("timestamp") AS INTEGER) AS hour, count(amount) AS transaction_count, avg(amount) AS avg_amount,
       avg(is_fraud) AS fraud_rate
FROM cur WHERE "timestamp" IS NOT NULL GROUP BY 1
"""

REPORT_SUMMARY = """
SELECT 'Executive Summary' AS report_type, TIMESTAMP '2026-06-01 00:00:00' AS generated_at,
       count(*) AS total_transactions,
       strftime(min("timestamp"), '%Y-%m-%d %H:%M:%S') || ' to ' || strftime(max("timestamp"), '%Y-%m-%d %H:%M:%S') AS date_range,
       count(*) FILTER (WHERE is_fraud = 1) AS fraud_detected,
       count(*) FILTER (WHERE is_fraud = 1) / nullif(count(*), 0) AS fraud_rate,
       coalesce(sum(amount), 0.0) AS total_amount, avg(amount) AS average_amount
FROM cur
"""

# Statement body plus any extra common table expressions it needs.
_STATEMENTS = {
    "dashboard_filter": (DASHBOARD_FILTER, ""),
    "filter_domains": (FILTER_DOMAINS, ""),
    "flagged_transactions": (FLAGGED_TRANSACTIONS, ""),
    "kpi_summary": (KPI_SUMMARY, ""),
    "fraud_overview": (FRAUD_OVERVIEW, ""),
    "daily_volume": (DAILY_VOLUME, ""),
    "daily_fraud": (DAILY_FRAUD, ""),
    "hourly_fraud": (HOURLY_FRAUD, ""),
    "category_fraud": (CATEGORY_FRAUD, ""),
    "category_summary": (CATEGORY_SUMMARY, ""),
    "fraud_by_amount_bin": (FRAUD_BY_AMOUNT_BIN, _BINNED),
    "category_amount_heatmap": (CATEGORY_AMOUNT_HEATMAP, _BINNED),
    "risk_heatmap": (RISK_HEATMAP, ""),
    "amount_histogram": (AMOUNT_HISTOGRAM, ""),
    "risk_histogram": (RISK_HISTOGRAM, ""),
    "recent_alerts": (RECENT_ALERTS, ""),
    "threshold_alerts": (THRESHOLD_ALERTS, ""),
    "rule_risk_levels": (RULE_RISK_LEVELS, ""),
    "attach_scores": (ATTACH_SCORES, ""),
    "risk_overview": (RISK_OVERVIEW, ""),
    "risk_distribution": (RISK_DISTRIBUTION, ""),
    "risk_by_category": (RISK_BY_CATEGORY, ""),
    "risk_by_hour": (RISK_BY_HOUR, ""),
    "risk_by_weekday": (RISK_BY_WEEKDAY, ""),
    "user_risk_profiles": (USER_RISK_PROFILES, _PROFILES),
    "user_risk_distribution": (USER_RISK_DISTRIBUTION, _PROFILES),
    "top_risky_users": (TOP_RISKY_USERS, _PROFILES),
    "search_users": (SEARCH_USERS, ""),
    "top_transactions": (TOP_TRANSACTIONS, ""),
    "user_features": (USER_FEATURES, ""),
    "user_fraud_stats": (USER_FRAUD_STATS, ""),
    "user_activity_histogram": (USER_ACTIVITY_HISTOGRAM, ""),
    "top_users": (TOP_USERS, _PER_USER),
    "user_drilldown": (USER_DRILLDOWN, ""),
    "preview_transactions": (PREVIEW_TRANSACTIONS, ""),
    "find_transaction": (FIND_TRANSACTION, ""),
    "executive_summary": (EXECUTIVE_SUMMARY, ""),
    "peak_risk": (PEAK_RISK, ""),
    "describe_amount": (DESCRIBE_AMOUNT, ""),
    "describe_amount_by_fraud": (DESCRIBE_AMOUNT_BY_FRAUD, ""),
    "correlation_matrix": (CORRELATION_MATRIX, _CORR_VALUES),
    "daily_stats": (DAILY_STATS, _DAILY),
    "describe_daily_stats": (DESCRIBE_DAILY_STATS, _DAILY),
    "hourly_stats": (HOURLY_STATS, ""),
    "report_summary": (REPORT_SUMMARY, ""),
}

def _compose(body: str, extra: str) -> str:
    ctes = CURRENT_CTE.strip()
    if extra:
        ctes += ",\n" + extra.strip()
    body = body.strip()
    if not body.upper().startswith("SELECT"):
        # The statement opens with further common table expressions of its own.
        ctes += ",\n"
    return f"WITH {ctes}\n{body}"


def statements() -> dict[str, str]:
    """Full SQL per job name, ready for DuckDB with the tables registered as views."""
    return {name: _compose(body, extra) for name, (body, extra) in _STATEMENTS.items()}


TIME_FEATURES = """
SELECT txn_id, CAST(hour("timestamp") AS INTEGER) AS hour, CAST(isodow("timestamp") - 1 AS INTEGER) AS day_of_week,
       CAST(month("timestamp") AS INTEGER) AS month, CAST("timestamp" AS DATE) AS txn_date, dayname("timestamp") AS day_name,
       CASE WHEN isodow("timestamp") - 1 >= 5 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN hour("timestamp") >= 22 OR hour("timestamp") <= 6 THEN 1 ELSE 0 END AS is_night,
       CASE WHEN hour("timestamp") >= 23 OR hour("timestamp") <= 5 THEN 1 ELSE 0 END AS is_risky_hour
FROM cur
"""

_AMOUNT_STATS = """
amt AS (SELECT avg(amount) AS m, stddev_samp(amount) AS s FROM cur),
amount_feats AS (
  SELECT c.txn_id,
         CASE WHEN c.amount > -1 THEN ln(c.amount + 1) END AS amount_log,
         CASE WHEN a.s IS NOT NULL AND a.s <> 0 THEN (c.amount - a.m) / a.s END AS amount_zscore,
         CASE WHEN c.amount <= 0 THEN NULL WHEN c.amount <= 50 THEN 'very_low' WHEN c.amount <= 200 THEN 'low'
              WHEN c.amount <= 500 THEN 'medium' WHEN c.amount <= 1000 THEN 'high' WHEN c.amount > 1000 THEN 'very_high' END
           AS amount_category
  FROM cur c, amt a
)
"""

AMOUNT_FEATURES = """
SELECT * FROM amount_feats
"""

_TAILS = """
cuts AS (SELECT quantile_cont(amount, 0.05) AS p05, quantile_cont(amount, 0.95) AS p95 FROM cur),
tails AS (
  SELECT c.txn_id, CASE WHEN c.amount > k.p95 THEN 1 ELSE 0 END AS is_high_amount,
         CASE WHEN c.amount < k.p05 THEN 1 ELSE 0 END AS is_low_amount
  FROM cur c, cuts k
)
"""

AMOUNT_TAIL_FLAGS = """
SELECT * FROM tails
"""

ZSCORE_ANOMALIES = """
SELECT c.txn_id,
       CASE WHEN (s.sa <> 0 AND abs((c.amount - s.ma) / s.sa) > 3) OR (s.sf <> 0 AND abs((c.is_fraud - s.mf) / s.sf) > 3)
            THEN 1 ELSE 0 END AS is_anomaly
FROM cur c, (SELECT avg(amount) AS ma, stddev_samp(amount) AS sa, avg(is_fraud) AS mf, stddev_samp(is_fraud) AS sf FROM cur) s
"""

EXTRACT_FEATURES = """
SELECT c.txn_id, CAST(hour(c."timestamp") AS INTEGER) AS hour, CAST(isodow(c."timestamp") - 1 AS INTEGER) AS day_of_week,
       CAST(month(c."timestamp") AS INTEGER) AS month,
       CASE WHEN isodow(c."timestamp") - 1 >= 5 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN hour(c."timestamp") >= 22 OR hour(c."timestamp") <= 6 THEN 1 ELSE 0 END AS is_night,
       f.amount_log, f.amount_zscore, f.amount_category,
       u.user_transaction_count, u.user_avg_amount, u.user_amount_std,
       abs(c.amount - u.user_avg_amount) AS amount_deviation,
       g.category_avg_amount, g.category_amount_std
FROM cur c
JOIN amount_feats f ON f.txn_id = c.txn_id
LEFT JOIN (SELECT user_id, count(amount) AS user_transaction_count, avg(amount) AS user_avg_amount,
                  CASE WHEN count(amount) = 1 THEN 0.0 ELSE stddev_samp(amount) END AS user_amount_std
           FROM cur WHERE user_id IS NOT NULL GROUP BY user_id) u ON u.user_id = c.user_id
LEFT JOIN (SELECT merchant_category, avg(amount) AS category_avg_amount,
                  CASE WHEN count(amount) = 1 THEN 0.0 ELSE stddev_samp(amount) END AS category_amount_std
           FROM cur WHERE merchant_category IS NOT NULL GROUP BY merchant_category) g
  ON g.merchant_category = c.merchant_category
"""

RISK_FEATURES = """
SELECT c.txn_id, CAST(hour(c."timestamp") AS INTEGER) AS hour,
       CASE WHEN hour(c."timestamp") >= 23 OR hour(c."timestamp") <= 5 THEN 1 ELSE 0 END AS is_risky_hour,
       t.is_high_amount, t.is_low_amount,
       coalesce(g.gap, 0.0) AS minutes_since_last,
       CASE WHEN coalesce(g.gap, 0.0) < 5 THEN 1 ELSE 0 END AS is_rapid_transaction,
       l.n AS location_frequency, CASE WHEN l.n < 10 THEN 1 ELSE 0 END AS is_rare_location
FROM cur c
JOIN tails t ON t.txn_id = c.txn_id
LEFT JOIN (
  SELECT txn_id, (epoch_us("timestamp") - lag(epoch_us("timestamp")) OVER (PARTITION BY user_id ORDER BY "timestamp", txn_id))
                 / 60000000.0 AS gap
  FROM cur WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL
) g ON g.txn_id = c.txn_id
LEFT JOIN (SELECT location, count(*) AS n FROM cur WHERE location IS NOT NULL GROUP BY location) l ON l.location = c.location
"""

TRANSACTION_VELOCITY = """
SELECT c.txn_id, coalesce(v.n, 0) AS transaction_velocity
FROM cur c
LEFT JOIN (
  SELECT a.txn_id, count(*) AS n
  FROM cur a JOIN cur b ON a.user_id = b.user_id
   AND b."timestamp" >= a."timestamp" - INTERVAL 60 MINUTE AND b."timestamp" < a."timestamp"
  GROUP BY a.txn_id
) v ON v.txn_id = c.txn_id
"""

LABEL_ENCODE = """
SELECT c.txn_id, CAST(d.code AS INTEGER) AS code
FROM cur c
JOIN (SELECT v, dense_rank() OVER (ORDER BY v COLLATE "binary") - 1 AS code
      FROM (SELECT DISTINCT coalesce(merchant_category, 'nan') AS v FROM cur)) d
  ON d.v = coalesce(c.merchant_category, 'nan')
"""

SCALE_FEATURES = """
SELECT c.txn_id, CASE WHEN c.amount IS NULL THEN NULL WHEN s.s = 0 THEN 0.0 ELSE (c.amount - s.m) / s.s END AS amount_scaled
FROM cur c, (SELECT avg(amount) AS m, stddev_pop(amount) AS s FROM cur) s
"""

PROFILE_TRANSACTIONS = """
SELECT count(*) AS row_count, 10 AS column_count, avg(amount) AS mean_amount,
       CAST((epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) // 86400000000 AS INTEGER) AS days_spanned,
       count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
       100.0 * count(*) FILTER (WHERE is_fraud = 1) / count(*) AS fraud_pct
FROM card_txns
"""

DROP_MISSING_ROWS = """
SELECT * FROM card_txns
WHERE txn_id IS NOT NULL AND user_id IS NOT NULL AND amount IS NOT NULL AND "timestamp" IS NOT NULL
  AND merchant_category IS NOT NULL AND merchant_name IS NOT NULL AND card_type IS NOT NULL AND location IS NOT NULL
  AND is_fraud IS NOT NULL AND ingested_at IS NOT NULL
"""


def _mode(column: str, cast: str = "") -> str:
    value = f"CAST({column} AS {cast})" if cast else column
    return (
        f"(SELECT {value} FROM card_txns WHERE {column} IS NOT NULL GROUP BY {column} "
        f"ORDER BY count(*) DESC, {column} {'COLLATE \"binary\"' if not cast else ''} LIMIT 1)"
    )


IMPUTE_MEAN_MODE = (
    "SELECT txn_id, "
    + "coalesce(user_id, " + _mode("user_id") + ", 'Unknown') AS user_id, "
    + "coalesce(amount, (SELECT avg(amount) FROM card_txns)) AS amount, \"timestamp\", "
    + "coalesce(merchant_category, " + _mode("merchant_category") + ", 'Unknown') AS merchant_category, "
    + "coalesce(merchant_name, " + _mode("merchant_name") + ", 'Unknown') AS merchant_name, "
    + "coalesce(card_type, " + _mode("card_type") + ", 'Unknown') AS card_type, "
    + "coalesce(location, " + _mode("location") + ", 'Unknown') AS location, is_fraud, ingested_at FROM card_txns"
)

_IMPUTED = (
    "imputed AS (SELECT txn_id, "
    + "coalesce(user_id, " + _mode("user_id") + ") AS user_id, "
    + "coalesce(amount, (SELECT quantile_cont(amount, 0.5) FROM card_txns)) AS amount, "
    + "coalesce(\"timestamp\", " + _mode('"timestamp"', "TIMESTAMP") + ") AS \"timestamp\", "
    + "coalesce(merchant_category, " + _mode("merchant_category") + ") AS merchant_category, "
    + "coalesce(merchant_name, " + _mode("merchant_name") + ") AS merchant_name, "
    + "coalesce(card_type, " + _mode("card_type") + ") AS card_type, "
    + "coalesce(location, " + _mode("location") + ") AS location, "
    + "coalesce(is_fraud, (SELECT CASE WHEN avg(is_fraud) > 0.5 THEN 1 ELSE 0 END FROM card_txns)) AS is_fraud, "
    + "ingested_at FROM card_txns)"
)

IMPUTE_MEDIAN_MODE = """
SELECT * FROM imputed
"""

DEDUPE_TRANSACTIONS = """
SELECT DISTINCT * FROM card_txns
"""

CLEAN_TRANSACTIONS = """
SELECT DISTINCT * FROM imputed WHERE amount >= 0
"""

NORMALIZE_AMOUNT = """
SELECT t.txn_id, t.ingested_at, t.amount,
       CASE WHEN t.amount IS NULL THEN NULL WHEN s.s = 0 THEN 0.0 ELSE (t.amount - s.m) / s.s END AS amount_normalized
FROM card_txns t, (SELECT avg(amount) AS m, stddev_pop(amount) AS s FROM card_txns) s
"""

_NULLS = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '#NA', '#N/A', '#N/A N/A', '<NA>', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"

_UPLOAD_TEXT = (
    "up AS (SELECT upload_id, line_no, "
    + ", ".join(
        f"CASE WHEN {c} IN {_NULLS} THEN NULL ELSE {c} END AS {c}"
        for c in ["user_id", "amount", "\"timestamp\"", "merchant_category", "merchant_name", "card_type", "location", "is_fraud"]
    )
    + " FROM txn_uploads),\n"
    + "typed AS (SELECT *, "
    + "CASE WHEN regexp_full_match(trim(amount), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
    + "AND NOT isinf(TRY_CAST(trim(amount) AS DOUBLE)) THEN TRY_CAST(trim(amount) AS DOUBLE) END AS amount_v, "
    + "CASE WHEN regexp_full_match(\"timestamp\", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    + "THEN try_strptime(\"timestamp\", '%Y-%m-%d %H:%M:%S') "
    + "WHEN regexp_full_match(\"timestamp\", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') "
    + "THEN try_strptime(\"timestamp\", '%Y-%m-%dT%H:%M:%S') "
    + "WHEN regexp_full_match(\"timestamp\", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') "
    + "THEN try_strptime(\"timestamp\", '%Y-%m-%d %H:%M') END AS ts_v FROM up)"
)

INGEST_UPLOADS = """
SELECT upload_id, line_no, user_id, amount_v AS amount, CAST(ts_v AS TIMESTAMP) AS "timestamp", merchant_category,
       merchant_name, card_type, location,
       CASE WHEN is_fraud = '0' THEN 0 WHEN is_fraud = '1' THEN 1 END AS is_fraud
FROM typed
"""

VALIDATE_UPLOADS = """
files AS (
  SELECT upload_id, count(*) AS lines, count(user_id) AS n_user_id, count(amount) AS n_amount,
         count("timestamp") AS n_timestamp, count(merchant_category) AS n_merchant_category,
         sum((user_id IS NULL)::INT + (amount IS NULL)::INT + ("timestamp" IS NULL)::INT
             + (merchant_category IS NULL)::INT + (merchant_name IS NULL)::INT + (card_type IS NULL)::INT
             + (location IS NULL)::INT + (is_fraud IS NULL)::INT) AS null_cells,
         count(*) FILTER (WHERE amount IS NOT NULL AND amount_v IS NULL) AS non_numeric_amount,
         count(*) FILTER (WHERE amount_v < 0) AS negative_amount,
         count(*) FILTER (WHERE "timestamp" IS NOT NULL AND ts_v IS NULL) AS bad_timestamp
  FROM typed GROUP BY upload_id
),
missing AS (
  SELECT upload_id, 'missing_column:user_id' AS "check", lines AS violations FROM files WHERE n_user_id = 0
  UNION ALL SELECT upload_id, 'missing_column:amount', lines FROM files WHERE n_amount = 0
  UNION ALL SELECT upload_id, 'missing_column:timestamp', lines FROM files WHERE n_timestamp = 0
  UNION ALL SELECT upload_id, 'missing_column:merchant_category', lines FROM files WHERE n_merchant_category = 0
)
SELECT upload_id, "check", CAST(violations AS BIGINT) AS violations FROM missing
UNION ALL
SELECT f.upload_id, k."check", CAST(CASE k."check" WHEN 'null_cells' THEN f.null_cells
                                  WHEN 'non_numeric_amount' THEN f.non_numeric_amount
                                  WHEN 'negative_amount' THEN f.negative_amount ELSE f.bad_timestamp END AS BIGINT)
FROM files f, (VALUES ('null_cells'), ('non_numeric_amount'), ('negative_amount'), ('bad_timestamp')) k("check")
WHERE f.upload_id NOT IN (SELECT upload_id FROM missing)
"""

_EVAL = """
runs AS (SELECT * FROM risk_scores QUALIFY row_number() OVER (PARTITION BY run_id, txn_id ORDER BY is_test) = 1),
ev AS (
  SELECT r.run_id, r.txn_id, c.is_fraud AS label, r.predicted_fraud AS predicted,
         coalesce(r.probability, -r.decision_value) AS score
  FROM runs r JOIN cur c ON c.txn_id = r.txn_id
  WHERE (r.is_test = 1 OR r.is_test IS NULL) AND c.is_fraud IS NOT NULL AND r.predicted_fraud IS NOT NULL
),
cm AS (
  SELECT run_id, count(*) FILTER (WHERE label = 1 AND predicted = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND predicted = 1) AS fp,
         count(*) FILTER (WHERE label = 0 AND predicted = 0) AS tn,
         count(*) FILTER (WHERE label = 1 AND predicted = 0) AS fn
  FROM ev GROUP BY run_id
),
pairs AS (
  SELECT p.run_id, avg(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS roc_auc
  FROM ev p JOIN ev n ON p.run_id = n.run_id AND p.label = 1 AND n.label = 0
  WHERE p.score IS NOT NULL AND n.score IS NOT NULL
  GROUP BY p.run_id
),
pts AS (
  SELECT run_id, score, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER (PARTITION BY run_id) AS p_all
  FROM (SELECT run_id, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
        FROM ev WHERE score IS NOT NULL GROUP BY run_id, score)
  WINDOW w AS (PARTITION BY run_id ORDER BY score DESC)
),
pr AS (
  SELECT run_id, CASE WHEN max(p_all) > 0 THEN sum((r - coalesce(r_prev, 0.0)) * (pr + coalesce(pr_prev, 1.0)) / 2) END AS pr_auc
  FROM (SELECT run_id, p_all, tp / p_all AS r, tp / (tp + fp) AS pr,
               lag(tp / p_all) OVER (PARTITION BY run_id ORDER BY score DESC) AS r_prev,
               lag(tp / (tp + fp)) OVER (PARTITION BY run_id ORDER BY score DESC) AS pr_prev
        FROM pts WHERE p_all > 0)
  GROUP BY run_id
)
"""

_R = "'run_20260529_logreg'"

CONFUSION_MATRIX = f"""
SELECT CAST(a.v AS INTEGER) AS actual, CAST(p.v AS INTEGER) AS predicted,
       (SELECT count(*) FROM ev WHERE run_id = {_R} AND label = a.v AND predicted = p.v) AS row_count
FROM (VALUES (0), (1)) a(v), (VALUES (0), (1)) p(v)
"""

CLASSIFICATION_REPORT = f"""
m AS (
  SELECT tp, fp, tn, fn, tp + fp + tn + fn AS total,
         coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
         coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0
  FROM (SELECT * FROM cm WHERE run_id = {_R} UNION ALL SELECT NULL, 0, 0, 0, 0 WHERE NOT EXISTS (SELECT 1 FROM cm WHERE run_id = {_R}))
),
f AS (SELECT *, CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
             CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0 FROM m)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, tn + fp AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, tp + fn FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total FROM f
UNION ALL SELECT 'weighted avg', coalesce((p0 * (tn + fp) + p1 * (tp + fn)) / nullif(total, 0), 0),
                 coalesce((r0 * (tn + fp) + r1 * (tp + fn)) / nullif(total, 0), 0),
                 coalesce((f0 * (tn + fp) + f1 * (tp + fn)) / nullif(total, 0), 0), total FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, coalesce((tp + tn) / nullif(total, 0), 0), total FROM f
"""

ROC_CURVE = f"""
SELECT NULL::DOUBLE AS threshold,
       CASE WHEN count(*) FILTER (WHERE label = 0) > 0 THEN 0.0 END AS fpr,
       CASE WHEN count(*) FILTER (WHERE label = 1) > 0 THEN 0.0 END AS tpr
FROM ev WHERE run_id = {_R}
UNION ALL
SELECT t.score, (SELECT count(*) FILTER (WHERE label = 0 AND score >= t.score) / nullif(count(*) FILTER (WHERE label = 0), 0) FROM ev WHERE run_id = {_R}),
       (SELECT count(*) FILTER (WHERE label = 1 AND score >= t.score) / nullif(count(*) FILTER (WHERE label = 1), 0) FROM ev WHERE run_id = {_R})
FROM (SELECT DISTINCT score FROM ev WHERE run_id = {_R} AND score IS NOT NULL) t
"""

ROC_AUC = f"""
SELECT {_R} AS run_id, (SELECT roc_auc FROM pairs WHERE run_id = {_R}) AS roc_auc
"""

PR_AUC = f"""
SELECT {_R} AS run_id, (SELECT pr_auc FROM pr WHERE run_id = {_R}) AS pr_auc
"""

EVALUATE_MODEL = """
SELECT r.run_id, coalesce(cm.tp + cm.fp + cm.tn + cm.fn, 0) AS eval_rows,
       coalesce((cm.tp + cm.tn) / nullif(cm.tp + cm.fp + cm.tn + cm.fn, 0), 0) AS accuracy,
       coalesce(cm.tp / nullif(cm.tp + cm.fp, 0), 0) AS precision,
       coalesce(cm.tp / nullif(cm.tp + cm.fn, 0), 0) AS recall,
       coalesce(2 * cm.tp / nullif(2 * cm.tp + cm.fp + cm.fn, 0), 0) AS f1,
       pairs.roc_auc, pr.pr_auc
FROM (SELECT DISTINCT run_id FROM risk_scores) r
LEFT JOIN cm ON cm.run_id = r.run_id LEFT JOIN pairs ON pairs.run_id = r.run_id LEFT JOIN pr ON pr.run_id = r.run_id
"""

COMPARE_MODELS = """
SELECT run_id, metric, value FROM (
  SELECT r.run_id,
         coalesce((cm.tp + cm.tn) / nullif(cm.tp + cm.fp + cm.tn + cm.fn, 0), 0) AS accuracy,
         coalesce(cm.tp / nullif(cm.tp + cm.fp, 0), 0) AS precision,
         coalesce(cm.tp / nullif(cm.tp + cm.fn, 0), 0) AS recall,
         coalesce(2 * cm.tp / nullif(2 * cm.tp + cm.fp + cm.fn, 0), 0) AS f1
  FROM (SELECT DISTINCT run_id FROM risk_scores) r LEFT JOIN cm ON cm.run_id = r.run_id
) UNPIVOT (value FOR metric IN (accuracy, precision, recall, f1))
"""

DETECTION_SUMMARY = """
SELECT a.run_id, a.scored_rows, a.flagged_count, 100.0 * a.flagged_count / a.scored_rows AS flagged_pct,
       CASE WHEN a.split IS NOT NULL THEN t.acc END AS test_accuracy,
       CASE WHEN a.split IS NOT NULL THEN t.auc END AS test_auc
FROM (SELECT run_id, count(*) AS scored_rows, count(*) FILTER (WHERE predicted_fraud = 1) AS flagged_count,
             max(is_test) AS split FROM runs GROUP BY run_id) a
LEFT JOIN (
  SELECT e.run_id, avg(CASE WHEN e.label = e.predicted THEN 1.0 ELSE 0.0 END) AS acc,
         (SELECT avg(CASE WHEN p.probability > n.probability THEN 1.0 WHEN p.probability = n.probability THEN 0.5 ELSE 0.0 END)
          FROM tst p JOIN tst n ON p.run_id = n.run_id AND p.label = 1 AND n.label = 0
          WHERE p.run_id = e.run_id AND p.probability IS NOT NULL AND n.probability IS NOT NULL) AS auc
  FROM tst e GROUP BY e.run_id
) t ON t.run_id = a.run_id
"""

_TEST_ROWS = """
tst AS (
  SELECT r.run_id, r.txn_id, c.is_fraud AS label, r.predicted_fraud AS predicted, r.probability
  FROM runs r JOIN cur c ON c.txn_id = r.txn_id
  WHERE r.is_test = 1 AND c.is_fraud IS NOT NULL AND r.predicted_fraud IS NOT NULL
)
"""

ANOMALY_PROBABILITY = """
SELECT r.txn_id,
       CASE WHEN r.decision_value IS NULL THEN NULL WHEN b.hi = b.lo THEN 0.5
            ELSE (b.hi - r.decision_value) / (b.hi - b.lo) END AS anomaly_probability
FROM ifr r, (SELECT min(decision_value) AS lo, max(decision_value) AS hi FROM ifr) b
"""

_IFOREST = """
ifr AS (SELECT * FROM risk_scores WHERE run_id = 'run_20260529_iforest'
        QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY predicted_fraud) = 1),
members AS (
  SELECT * FROM risk_scores WHERE run_id IN ('run_20260529_iforest', 'run_20260529_logreg')
  QUALIFY row_number() OVER (PARTITION BY run_id, txn_id ORDER BY predicted_fraud) = 1
)
"""

ENSEMBLE_ANY = """
SELECT txn_id, CAST(max(predicted_fraud) AS INTEGER) AS any_flag FROM members GROUP BY txn_id
"""

ENSEMBLE_VOTE = """
SELECT txn_id, CAST(CASE WHEN avg(predicted_fraud) >= 0.5 THEN 1 WHEN avg(predicted_fraud) IS NOT NULL THEN 0 END AS INTEGER)
       AS ensemble_prediction
FROM members GROUP BY txn_id
"""

ENSEMBLE_PROBABILITY = """
SELECT txn_id, avg(coalesce(probability, CAST(predicted_fraud AS DOUBLE))) AS ensemble_probability
FROM members GROUP BY txn_id
"""

_STATEMENTS.update(
    {
        "time_features": (TIME_FEATURES, ""),
        "amount_features": (AMOUNT_FEATURES, _AMOUNT_STATS),
        "amount_tail_flags": (AMOUNT_TAIL_FLAGS, _TAILS),
        "zscore_anomalies": (ZSCORE_ANOMALIES, ""),
        "extract_features": (EXTRACT_FEATURES, _AMOUNT_STATS),
        "risk_features": (RISK_FEATURES, _TAILS),
        "transaction_velocity": (TRANSACTION_VELOCITY, ""),
        "label_encode": (LABEL_ENCODE, ""),
        "scale_features": (SCALE_FEATURES, ""),
        "profile_transactions": (PROFILE_TRANSACTIONS, ""),
        "drop_missing_rows": (DROP_MISSING_ROWS, ""),
        "impute_mean_mode": (IMPUTE_MEAN_MODE, ""),
        "impute_median_mode": (IMPUTE_MEDIAN_MODE, _IMPUTED),
        "dedupe_transactions": (DEDUPE_TRANSACTIONS, ""),
        "clean_transactions": (CLEAN_TRANSACTIONS, _IMPUTED),
        "normalize_amount": (NORMALIZE_AMOUNT, ""),
        "ingest_uploads": (INGEST_UPLOADS, _UPLOAD_TEXT),
        "validate_uploads": (VALIDATE_UPLOADS, _UPLOAD_TEXT),
        "confusion_matrix": (CONFUSION_MATRIX, _EVAL),
        "classification_report": (CLASSIFICATION_REPORT, _EVAL),
        "roc_curve": (ROC_CURVE, _EVAL),
        "roc_auc": (ROC_AUC, _EVAL),
        "pr_auc": (PR_AUC, _EVAL),
        "evaluate_model": (EVALUATE_MODEL, _EVAL),
        "compare_models": (COMPARE_MODELS, _EVAL),
        "detection_summary": (DETECTION_SUMMARY, _EVAL + "," + _TEST_ROWS),
        "anomaly_probability": (ANOMALY_PROBABILITY, _IFOREST),
        "ensemble_any": (ENSEMBLE_ANY, _IFOREST),
        "ensemble_vote": (ENSEMBLE_VOTE, _IFOREST),
        "ensemble_probability": (ENSEMBLE_PROBABILITY, _IFOREST),
    }
)

EXPORT_HIGH_RISK_CSV = """
SELECT txn_id, user_id, amount, "timestamp", merchant_category, merchant_name, card_type, location, is_fraud,
       predicted_fraud, risk_score
FROM scored WHERE risk_score >= 0.5
"""

EXPORT_REPORT_ROWS = """
SELECT txn_id, user_id, amount, "timestamp", merchant_category, merchant_name, card_type, location, is_fraud FROM cur
"""

_STATEMENTS.update(
    {
        "export_high_risk_csv": (EXPORT_HIGH_RISK_CSV, ""),
        "export_report_csv": (EXPORT_REPORT_ROWS, ""),
        "export_report_json": (EXPORT_REPORT_ROWS, ""),
    }
)

USER_VELOCITY_PROFILE = """
SELECT user_id, count(*) AS transaction_count, avg(v) AS mean_velocity, quantile_cont(v, 0.5) AS median_velocity,
       quantile_cont(v, 0.95) AS p95_velocity, max(v) AS max_velocity, count(*) FILTER (WHERE v > 2) AS burst_transactions,
       count(*) FILTER (WHERE v > 2 AND before <= 2) AS burst_count,
       CAST(count(*) FILTER (WHERE v > 2 AND before <= 2) > 0 AS INTEGER) AS has_burst
FROM (SELECT user_id, v, lag(v, 1, 0) OVER (PARTITION BY user_id ORDER BY "timestamp", txn_id) AS before
      FROM (SELECT user_id, txn_id, "timestamp",
                   count(*) OVER (PARTITION BY user_id ORDER BY "timestamp"
                                  RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS v
            FROM cur WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL))
GROUP BY user_id
"""

COMPROMISED_MERCHANTS = """
SELECT merchant_name, count(DISTINCT c.user_id) AS user_count,
       count(DISTINCT CASE WHEN c."timestamp" < f.t AND c."timestamp" >= f.t - INTERVAL 720 HOUR THEN c.user_id END) AS exposed_users,
       exposed_users / user_count AS exposed_share
FROM cur c LEFT JOIN (SELECT user_id, min("timestamp") AS t FROM cur WHERE is_fraud = 1 GROUP BY user_id) f ON f.user_id = c.user_id
WHERE c.user_id IS NOT NULL AND merchant_name IS NOT NULL AND c."timestamp" IS NOT NULL
GROUP BY merchant_name HAVING count(DISTINCT c.user_id) >= 5
"""

RISK_ANALYSIS_FILTER = f"""
SELECT txn_id, user_id, amount, "timestamp", merchant_category, predicted_fraud, risk_score, {BAND.format(s="risk_score")} AS risk_category
FROM scored WHERE amount IS NOT NULL
"""

_STATEMENTS.update(
    {
        "user_velocity_profile": (USER_VELOCITY_PROFILE, ""),
        "compromised_merchants": (COMPROMISED_MERCHANTS, ""),
        "risk_analysis_filter": (RISK_ANALYSIS_FILTER, ""),
    }
)

THRESHOLD_TRADEOFF = """
SELECT t AS threshold, count(*) FILTER (WHERE s >= t) AS flagged_count, count(*) FILTER (WHERE s >= t AND is_fraud = 1) AS caught_frauds,
       count(*) FILTER (WHERE s >= t AND is_fraud = 0) AS false_alarms,
       coalesce(count(*) FILTER (WHERE s >= t AND is_fraud = 1) / nullif(count(*) FILTER (WHERE s >= t), 0), 0.0) AS "precision",
       coalesce(count(*) FILTER (WHERE s >= t AND is_fraud = 1) / nullif(count(*) FILTER (WHERE is_fraud = 1), 0), 0.0) AS recall,
       coalesce(sum(amount) FILTER (WHERE s >= t AND is_fraud = 1), 0.0) AS caught_amount,
       coalesce(sum(amount) FILTER (WHERE s < t AND is_fraud = 1), 0.0) AS missed_amount
FROM (SELECT k / 100.0::DOUBLE AS t FROM range(101) r(k)) LEFT JOIN
     (SELECT risk_score AS s, is_fraud, amount FROM scored
      WHERE coalesce(is_test, 1) = 1 AND is_fraud IS NOT NULL AND predicted_fraud IS NOT NULL) ON true
GROUP BY t
"""

RESTATED_FRAUD_FIGURES = """
SELECT d.txn_date, d.as_of_date, count(v.txn_id) AS transaction_count, count(v.is_fraud) AS labelled_count,
       count(*) FILTER (WHERE v.is_fraud = 1) AS fraud_count, coalesce(sum(v.amount) FILTER (WHERE v.is_fraud = 1), 0.0) AS fraud_amount
FROM (SELECT txn_date, came AS as_of_date FROM versions UNION SELECT txn_date, went FROM versions WHERE went IS NOT NULL) d
LEFT JOIN versions v ON v.txn_date = d.txn_date AND v.came <= d.as_of_date AND (v.went IS NULL OR v.went > d.as_of_date)
WHERE d.txn_date IS NOT NULL GROUP BY d.txn_date, d.as_of_date
"""

_VERSIONS = """
versions AS (
  SELECT txn_id, is_fraud, amount, CAST("timestamp" AS DATE) AS txn_date, CAST(ingested_at AS DATE) AS came,
         CAST(lead(ingested_at) OVER (PARTITION BY txn_id ORDER BY ingested_at) AS DATE) AS went
  FROM (SELECT DISTINCT ON (txn_id, ingested_at) * FROM card_txns)
)
"""

FEATURE_DRIFT = """
SELECT run_id, feature, week_start, CAST(sum(n) AS BIGINT) AS new_rows, 0.5 * sum(abs(n / week_rows - old_n / nullif(old_rows, 0))) AS drift
FROM (SELECT w.run_id, w.feature, w.week_start, v.value,
             (SELECT count(*) FROM watched x WHERE x.run_id = w.run_id AND x.feature = w.feature AND x.is_new
                AND x.week_start = w.week_start AND x.value IS NOT DISTINCT FROM v.value) AS n,
             (SELECT count(*) FROM watched x WHERE x.run_id = w.run_id AND x.feature = w.feature AND NOT x.is_new
                AND x.value IS NOT DISTINCT FROM v.value) AS old_n,
             w.week_rows, (SELECT count(*) FROM watched x WHERE x.run_id = w.run_id AND x.feature = w.feature AND NOT x.is_new) AS old_rows
      FROM (SELECT run_id, feature, week_start, count(*) AS week_rows FROM watched WHERE is_new GROUP BY ALL) w
      JOIN (SELECT DISTINCT run_id, feature, value FROM watched) v ON v.run_id = w.run_id AND v.feature = w.feature)
GROUP BY run_id, feature, week_start
"""

_WATCHED = """
watched AS (
  SELECT run_id, feature, value, CAST(date_trunc('week', "timestamp") AS DATE) AS week_start, "timestamp" >= trained_at AS is_new
  FROM model_runs r JOIN
       (SELECT "timestamp", unnest(['amount', 'merchant_category', 'card_type', 'location']) AS feature,
               unnest([CASE WHEN amount <= 0 THEN NULL WHEN amount <= 50 THEN 'very_low' WHEN amount <= 200 THEN 'low'
                            WHEN amount <= 500 THEN 'medium' WHEN amount <= 1000 THEN 'high' WHEN amount > 1000 THEN 'very_high' END,
                       merchant_category, card_type, location]) AS value
        FROM cur WHERE "timestamp" IS NOT NULL) f
  ON r.feature_names IS NULL OR list_contains(r.feature_names, f.feature)
)
"""

ID_SEARCH_INDEX = """
SELECT search_text, id_type, id, count(*) AS transaction_count
FROM (SELECT 'transaction' AS id_type, CAST(txn_id AS VARCHAR) AS id FROM cur
      UNION ALL SELECT 'user', user_id FROM cur WHERE user_id IS NOT NULL)
JOIN (SELECT unnest(['000012', 'SER_00', '_0']) AS search_text) ON contains(lower(id), lower(search_text))
GROUP BY search_text, id_type, id
"""

_STATEMENTS.update(
    {
        "threshold_tradeoff": (THRESHOLD_TRADEOFF, ""),
        "feature_drift": (FEATURE_DRIFT, _WATCHED),
        "id_search_index": (ID_SEARCH_INDEX, ""),
    }
)
