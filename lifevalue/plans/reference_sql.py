"""Reference SQL of the jobs, written independently of the Spark code, for tests.

Each constant is a complete DuckDB query over the extracts registered as
views under their own names (``staged_orders``, ``order_lines``,
``member_profiles``, ``enterprise_txns``, ``warehouse_orders``), and returns
what the job of the same name returns.  Shared steps are spelled once as CTE
fragments.  The value model is written with ``lgamma`` instead of the finite
sums the Spark code uses, so the two check each other.
"""

from lifevalue.operators.encoding import MEDIAN_COLUMNS, MODE_COLUMNS, ONE_HOT_COLUMNS, SCALED_COLUMNS
from lifevalue.sources.schemas import PROFILE_ATTRIBUTES

# ---------------------------------------------------------------- shared CTEs

_STAGED = """staged AS (
  SELECT order_id, replace(customer_id, ',', '/') AS customer_id, order_timestamp, order_revenue,
         order_discount_value, is_gift_card_used, total_tip_received, loaded_at
  FROM staged_orders)"""

_FLAGS = """flags AS (
  SELECT *, coalesce(lead(order_revenue) OVER w IS NOT NULL
                     AND abs(lead(order_revenue) OVER w) = abs(order_revenue)
                     AND ((order_revenue < 0) <> (lead(order_revenue) OVER w < 0)), false) AS flagged
  FROM staged WHERE order_revenue IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id ORDER BY abs(order_revenue), order_id, order_revenue))"""

_CANCELLED = """cancelled AS (
  SELECT * EXCLUDE (flagged, prev_flag) FROM (
    SELECT *, lag(flagged) OVER (PARTITION BY customer_id ORDER BY abs(order_revenue), order_id, order_revenue)
           AS prev_flag FROM flags)
  WHERE NOT flagged AND NOT coalesce(prev_flag, false)
  UNION ALL SELECT * FROM staged WHERE order_revenue IS NULL)"""

_WHALES = """whales AS (
  SELECT customer_id, CAST(sum(order_revenue) AS DECIMAL(28, 2)) AS total_revenue,
         CAST(row_number() OVER (ORDER BY sum(order_revenue) DESC NULLS LAST, customer_id) AS INTEGER) AS rank
  FROM staged GROUP BY customer_id QUALIFY rank <= 100)"""

_ENTERPRISE = """enterprise AS (
  SELECT DISTINCT replace(customer_id, ',', '/') AS customer_id FROM staged_orders
  WHERE customer_id IN (SELECT customer_id FROM enterprise_txns))"""

_EXCLUDED = """excluded AS (SELECT customer_id FROM enterprise UNION SELECT customer_id FROM whales)"""

_CLEAN = """clean AS (
  SELECT order_id, customer_id, order_timestamp, CAST(order_timestamp AS DATE) AS order_date,
         CASE WHEN order_revenue < 0 THEN CAST(1 AS DECIMAL(18, 2)) ELSE order_revenue END AS order_revenue,
         order_discount_value
  FROM cancelled WHERE customer_id NOT IN (SELECT customer_id FROM excluded))"""

_CLEAN_CHAIN = ",\n".join([_STAGED, _FLAGS, _CANCELLED, _WHALES, _ENTERPRISE, _EXCLUDED, _CLEAN])

_NEW = """new_customers AS (
  SELECT customer_id, min(order_timestamp) AS first_order_timestamp FROM staged GROUP BY customer_id
  HAVING min(order_timestamp) >= TIMESTAMP '2024-04-01 00:00:00')"""

_LINES = """lines AS (SELECT * REPLACE (replace(customer_id, ',', '/') AS customer_id) FROM order_lines)"""

_LINE_FEATS = """first_line AS (
  SELECT customer_id, product_title AS first_product, product_category AS first_product_category,
         order_timestamp AS t
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
               ORDER BY order_timestamp, product_title NULLS LAST, product_category NULLS LAST) AS rn FROM lines)
  WHERE rn = 1),
line_counts AS (
  SELECT customer_id,
         count(*) FILTER (WHERE contains(lower(product_title), 'bundle')) AS num_bundle,
         count(*) FILTER (WHERE lower(product_category) = 'subscription') AS num_subscription
  FROM lines GROUP BY customer_id),
line_feats AS (
  SELECT f.customer_id, first_product, first_product_category,
         CAST(num_bundle > 0 AS INTEGER) AS is_bundle, CAST(num_bundle AS BIGINT) AS num_bundle,
         CAST(num_subscription > 0 AS INTEGER) AS is_subscription,
         CAST(num_subscription AS BIGINT) AS num_subscription,
         CAST(isodow(t) - 1 AS INTEGER) AS first_order_day_of_week, CAST(hour(t) AS INTEGER) AS first_order_hour_of_day
  FROM first_line f JOIN line_counts c USING (customer_id))"""

_ORDER_FEATS = """first_order AS (
  SELECT customer_id, order_revenue, order_discount_value, order_timestamp
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
               ORDER BY order_timestamp, order_id, order_revenue NULLS FIRST, order_discount_value NULLS FIRST) AS rn
        FROM staged) WHERE rn = 1),
basket AS (
  SELECT s.customer_id, count(*) AS n FROM staged s JOIN first_order f
    ON s.customer_id = f.customer_id AND s.order_timestamp = f.order_timestamp GROUP BY s.customer_id),
order_feats AS (
  SELECT f.customer_id,
         CAST(CASE WHEN order_revenue = 0 THEN 1 ELSE 0 END AS INTEGER) AS is_free,
         CAST(CASE WHEN order_revenue = 0 THEN 1 ELSE 0 END AS BIGINT) AS num_free,
         CAST(order_revenue AS DOUBLE) AS first_order_value,
         CAST(order_discount_value AS DOUBLE) AS first_order_discount_value,
         CAST(b.n AS BIGINT) AS first_basket_size, CAST(b.n AS BIGINT) AS package_count
  FROM first_order f JOIN basket b USING (customer_id))"""

_PROFILES = ("profiles AS (SELECT replace(customer_id, ',', '/') AS customer_id, "
             + ", ".join(PROFILE_ATTRIBUTES) + " FROM member_profiles)")

_FEATURE_SELECT = ("SELECT p.customer_id, " + ", ".join(f"p.{c}" for c in PROFILE_ATTRIBUTES) + """,
       l.first_product, l.first_product_category, o.is_free, o.num_free, l.is_bundle, l.num_bundle,
       l.is_subscription, l.num_subscription, o.first_order_value, o.first_order_discount_value,
       l.first_order_day_of_week, l.first_order_hour_of_day, o.first_basket_size, o.package_count
FROM profiles p JOIN line_feats l USING (customer_id) LEFT JOIN order_feats o USING (customer_id)""")

_FEATURES_ALL = "features AS (" + _FEATURE_SELECT + ")"
_FEATURES_CLEAN = ("features AS (" + _FEATURE_SELECT
                   + "\nWHERE p.customer_id IN (SELECT customer_id FROM clean))")

_FEATURE_CHAIN = ",\n".join([_CLEAN_CHAIN, _LINES, _LINE_FEATS, _ORDER_FEATS, _PROFILES, _FEATURES_CLEAN])


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


# ---------------------------------------------------------------- cleaning and cohorts

SANITIZE_IDS = """
SELECT raw_id, replace(raw_id, ',', '/') AS customer_id FROM (
  SELECT customer_id AS raw_id FROM staged_orders UNION SELECT customer_id FROM order_lines
  UNION SELECT customer_id FROM member_profiles UNION SELECT customer_id FROM enterprise_txns)
WHERE raw_id IS NOT NULL"""

PREPARE_ORDERS = _with(_STAGED) + """
SELECT order_id, customer_id, order_timestamp, CAST(order_timestamp AS DATE) AS order_date,
       order_revenue, order_discount_value FROM staged"""

REPLACE_NEGATIVE_REVENUE = _with(_STAGED) + """
SELECT order_id, customer_id,
       CASE WHEN order_revenue < 0 THEN CAST(1 AS DECIMAL(18, 2)) ELSE order_revenue END AS order_revenue
FROM staged"""

FLAG_CREDIT_MEMOS = _with(_STAGED, _FLAGS) + "SELECT order_id, customer_id, order_revenue, flagged FROM flags"

CANCEL_CREDIT_MEMOS = _with(_STAGED, _FLAGS, _CANCELLED) + \
    "SELECT order_id, customer_id, order_timestamp, order_revenue FROM cancelled"

CANCEL_CREDIT_MEMOS_ONE_TO_ONE = _with(_STAGED) + """,
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, abs(order_revenue), order_revenue < 0
                               ORDER BY order_id) AS k,
         count(*) FILTER (WHERE order_revenue > 0) OVER (PARTITION BY customer_id, abs(order_revenue)) AS n_sales,
         count(*) FILTER (WHERE order_revenue < 0) OVER (PARTITION BY customer_id, abs(order_revenue)) AS n_refunds
  FROM staged WHERE order_revenue IS NOT NULL AND order_revenue <> 0)
SELECT order_id, customer_id, order_timestamp, order_revenue FROM numbered WHERE k > least(n_sales, n_refunds)
UNION ALL SELECT order_id, customer_id, order_timestamp, order_revenue FROM staged
WHERE order_revenue IS NULL OR order_revenue = 0"""

CREDIT_MEMO_AUDIT = _with(_STAGED, _FLAGS, _CANCELLED) + """,
before AS (SELECT customer_id, count(*) AS n, coalesce(sum(order_revenue), 0) AS amount FROM staged GROUP BY 1),
after AS (SELECT customer_id, count(*) AS n, coalesce(sum(order_revenue), 0) AS amount,
                 count(*) FILTER (WHERE order_revenue < 0) AS neg FROM cancelled GROUP BY 1)
SELECT b.customer_id, CAST(b.n - coalesce(a.n, 0) AS BIGINT) AS cancelled_rows,
       CAST(coalesce(a.neg, 0) AS BIGINT) AS replaced_negatives,
       CAST(b.amount - coalesce(a.amount, 0) AS DECIMAL(28, 2)) AS cancelled_amount
FROM before b LEFT JOIN after a USING (customer_id)
WHERE b.n - coalesce(a.n, 0) > 0 OR coalesce(a.neg, 0) > 0"""

ENTERPRISE_CUSTOMERS = _with(_ENTERPRISE) + "SELECT customer_id FROM enterprise"

WHALE_CUSTOMERS = _with(_STAGED, _WHALES) + "SELECT customer_id, total_revenue, rank FROM whales"

EXCLUDED_CUSTOMERS = _with(_STAGED, _WHALES, _ENTERPRISE, _EXCLUDED) + "SELECT customer_id FROM excluded"

REMOVE_EXCLUDED_CUSTOMERS = _with(_STAGED, _WHALES, _ENTERPRISE, _EXCLUDED) + """
SELECT * FROM staged WHERE customer_id NOT IN (SELECT customer_id FROM excluded)"""

COHORT_DIFFERENCES = _with(_STAGED, _WHALES, _ENTERPRISE) + """,
ordering AS (SELECT DISTINCT customer_id FROM staged)
SELECT 'enterprise_without_orders' AS label, CAST(count(*) AS BIGINT) AS customers FROM enterprise
  WHERE customer_id NOT IN (SELECT customer_id FROM ordering)
UNION ALL SELECT 'whales_without_orders', CAST(count(*) AS BIGINT) FROM whales
  WHERE customer_id NOT IN (SELECT customer_id FROM ordering)
UNION ALL SELECT 'enterprise_not_whale', CAST(count(*) AS BIGINT) FROM enterprise
  WHERE customer_id NOT IN (SELECT customer_id FROM whales)
UNION ALL SELECT 'enterprise_and_whale', CAST(count(*) AS BIGINT) FROM enterprise
  WHERE customer_id IN (SELECT customer_id FROM whales)"""

NEW_CUSTOMERS = _with(_STAGED, _NEW) + "SELECT customer_id, first_order_timestamp FROM new_customers"

COHORT_LISTS = _with(_STAGED, _WHALES, _ENTERPRISE, _NEW) + """
SELECT 'enterprise' AS cohort, customer_id, CAST(NULL AS DECIMAL(28, 2)) AS total_revenue FROM enterprise
UNION ALL SELECT 'whale', customer_id, total_revenue FROM whales
UNION ALL SELECT 'new', customer_id, NULL FROM new_customers"""

CLEAN_ORDERS = _with(_CLEAN_CHAIN) + "SELECT * FROM clean"

STAGE_COUNTS = _with(_CLEAN_CHAIN) + """
SELECT stage_no, stage, rows, customers,
       CAST(coalesce(lag(customers) OVER (ORDER BY stage_no) - customers, 0) AS BIGINT) AS customers_lost
FROM (SELECT 1 AS stage_no, 'raw' AS stage, CAST(count(*) AS BIGINT) AS rows,
             CAST(count(DISTINCT customer_id) AS BIGINT) AS customers FROM staged
      UNION ALL SELECT 2, 'credit_memos_cancelled', count(*), count(DISTINCT customer_id) FROM cancelled
      UNION ALL SELECT 3, 'customers_excluded', count(*), count(DISTINCT customer_id) FROM clean)"""


# ---------------------------------------------------------------- features

COHORT_REVENUE_CURVES = _with(_CLEAN_CHAIN) + """, sales AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month, order_revenue FROM clean
          WHERE order_revenue > 0 AND order_date IS NOT NULL),
joined AS (SELECT customer_id, min(month) AS cohort_month FROM sales GROUP BY customer_id),
members AS (SELECT cohort_month, count(customer_id) AS customers FROM joined GROUP BY cohort_month),
curve AS (SELECT j.cohort_month, s.month, count(DISTINCT s.customer_id) AS active_customers,
                 sum(s.order_revenue) AS revenue
          FROM sales s JOIN joined j ON s.customer_id IS NOT DISTINCT FROM j.customer_id GROUP BY ALL)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, customers,
       active_customers, CAST(revenue AS DECIMAL(28, 2)) AS revenue,
       CAST(sum(revenue) OVER (PARTITION BY cohort_month ORDER BY month) AS DECIMAL(28, 2)) AS cumulative_revenue
FROM curve JOIN members USING (cohort_month)"""

KEEP_CUSTOMERS = _with(_CLEAN_CHAIN, _PROFILES) + """,
lines AS (SELECT * REPLACE (replace(customer_id, ',', '/') AS customer_id) FROM order_lines)
SELECT * FROM lines WHERE customer_id IN (SELECT customer_id FROM profiles)
  AND customer_id IN (SELECT customer_id FROM clean)"""

FREE_FIRST_ORDER = _with(_STAGED, _ORDER_FEATS) + "SELECT customer_id, is_free, num_free FROM order_feats"

FIRST_ORDER_VALUE = _with(_STAGED, _ORDER_FEATS) + \
    "SELECT customer_id, first_order_value, first_order_discount_value FROM order_feats"

FIRST_BASKET_SIZE = _with(_STAGED, _ORDER_FEATS) + \
    "SELECT customer_id, first_basket_size, package_count FROM order_feats"

BUNDLE_COUNTS = _with(_LINES, _LINE_FEATS) + "SELECT customer_id, is_bundle, num_bundle FROM line_feats"

SUBSCRIPTION_COUNTS = _with(_LINES, _LINE_FEATS) + \
    "SELECT customer_id, is_subscription, num_subscription FROM line_feats"

FIRST_ORDER_TIME = _with(_LINES, _LINE_FEATS) + \
    "SELECT customer_id, first_order_day_of_week, first_order_hour_of_day FROM line_feats"

FIRST_PRODUCT = _with(_LINES, _LINE_FEATS) + \
    "SELECT customer_id, first_product, first_product_category FROM line_feats"

CUSTOMER_FEATURES = _with(_STAGED, _LINES, _LINE_FEATS, _ORDER_FEATS, _PROFILES, _FEATURES_ALL) + \
    "SELECT * FROM features"

CUSTOMER_FEATURE_TABLE = _with(_FEATURE_CHAIN) + "SELECT * FROM features"

ADD_TRANSACTION_TOTALS = _with(_FEATURE_CHAIN) + """
SELECT f.customer_id, CAST(sum(c.order_revenue) AS DECIMAL(28, 2)) AS total_order_revenue,
       CAST(count(c.order_id) AS BIGINT) AS total_counts_of_orders
FROM features f LEFT JOIN clean c USING (customer_id) GROUP BY f.customer_id"""

SPLIT_COHORTS = _with(_FEATURE_CHAIN, _NEW) + """
SELECT customer_id, CASE WHEN customer_id IN (SELECT customer_id FROM new_customers)
                         THEN 'early' ELSE 'established' END AS cohort FROM features"""


# ---------------------------------------------------------------- encoding

def _mode_fill(col: str) -> str:
    return (f"coalesce({col}, (SELECT {col} FROM features WHERE {col} IS NOT NULL GROUP BY {col} "
            f"ORDER BY count(*) DESC, {col} LIMIT 1)) AS {col}")


_MODE_FILLED = ("mode_filled AS (SELECT customer_id, " + ", ".join(_mode_fill(c) for c in MODE_COLUMNS)
                + ", is_bundle, num_bundle, num_subscription FROM features)")

IMPUTE_MODE = _with(_FEATURE_CHAIN, _MODE_FILLED) + \
    "SELECT customer_id, " + ", ".join(MODE_COLUMNS) + " FROM mode_filled"


def _median_fill(col: str) -> str:
    return f"coalesce(CAST({col} AS DOUBLE), (SELECT median(CAST({col} AS DOUBLE)) FROM features)) AS {col}"


_MEDIAN_FILLED = ("median_filled AS (SELECT customer_id, " + ", ".join(_median_fill(c) for c in MEDIAN_COLUMNS)
                  + " FROM features)")

IMPUTE_MEDIAN = _with(_FEATURE_CHAIN, _MEDIAN_FILLED) + \
    "SELECT customer_id, " + ", ".join(MEDIAN_COLUMNS) + " FROM median_filled"

IMPUTE_CONSTANT = _with(_FEATURE_CHAIN) + """
SELECT customer_id, coalesce(first_product, 'Unknown') AS first_product,
       coalesce(certification_status, 'Unknown') AS certification_status,
       coalesce(job_title, 'Unknown') AS job_title FROM features"""

LABEL_ENCODE = _with(_FEATURE_CHAIN) + """,
filled AS (SELECT customer_id, coalesce(first_product, 'Unknown') AS p,
                  coalesce(certification_status, 'Unknown') AS c, coalesce(job_title, 'Unknown') AS j FROM features)
SELECT customer_id,
       CAST(dense_rank() OVER (ORDER BY p) - 1 AS INTEGER) AS first_product,
       CAST(dense_rank() OVER (ORDER BY c) - 1 AS INTEGER) AS certification_status,
       CAST(dense_rank() OVER (ORDER BY j) - 1 AS INTEGER) AS job_title
FROM filled"""


def _one_hot_part(col: str) -> str:
    return (f"SELECT m.customer_id, '{col}_' || CAST(l.v AS VARCHAR) AS feature, "
            f"CAST(coalesce(m.{col} = l.v, false) AS INTEGER) AS value "
            f"FROM mode_filled m CROSS JOIN (SELECT DISTINCT {col} AS v FROM mode_filled "
            f"WHERE {col} > (SELECT min({col}) FROM mode_filled)) l")


ONE_HOT_LEVELS = _with(_FEATURE_CHAIN, _MODE_FILLED) + "\nUNION ALL\n".join(_one_hot_part(c) for c in ONE_HOT_COLUMNS)


def _z(col: str) -> str:
    return (f"CASE WHEN (SELECT stddev_pop({col}) FROM median_filled) = 0 THEN 0.0 ELSE "
            f"({col} - (SELECT avg({col}) FROM median_filled)) / (SELECT stddev_pop({col}) FROM median_filled) "
            f"END AS {col}")


STANDARDIZE = _with(_FEATURE_CHAIN, _MEDIAN_FILLED) + \
    "SELECT customer_id, " + ", ".join(_z(c) for c in SCALED_COLUMNS) + " FROM median_filled"

# ---------------------------------------------------------------- value model

_PARAMS = "params AS (SELECT 9.5 AS r, 4200.0 AS alpha, 0.4 AS a, 1.5 AS b)"

_LOG = """log AS (
  SELECT replace(cust_code, ',', '/') AS customer_id, CAST(order_timestamp AS DATE) AS purchase_date,
         order_value AS revenue
  FROM warehouse_orders WHERE order_value > 0 AND NOT isnan(order_value))"""

_CLEAN_LOG = """log AS (
  SELECT customer_id, order_date AS purchase_date, CAST(order_revenue AS DOUBLE) AS revenue
  FROM clean WHERE order_revenue > 0)"""

_SUMMARY = """days AS (SELECT customer_id, purchase_date, sum(revenue) AS rev FROM log GROUP BY ALL),
gaps AS (SELECT *, purchase_date - lag(purchase_date) OVER (PARTITION BY customer_id ORDER BY purchase_date) AS gap
         FROM days),
summary AS (
  SELECT customer_id, min(purchase_date) AS first, CAST(count(*) - 1 AS BIGINT) AS x,
         CAST(max(purchase_date) - min(purchase_date) AS DOUBLE) AS t_x,
         CAST((SELECT max(purchase_date) FROM log) - min(purchase_date) AS DOUBLE) AS T_cal,
         coalesce(sum(ln(gap)), 0.0) AS litt, sum(rev) AS sales, sum(rev) - arg_min(rev, purchase_date) AS sales_x
  FROM gaps GROUP BY customer_id)"""

_ALIVE = """alive AS (
  SELECT s.*, 1.0 / (1.0 + exp(ln(a / (b + x)) + (r + x) * ln((alpha + T_cal) / (alpha + t_x)))) AS prob_alive
  FROM summary s, params)"""


def _horizon_rows(days_expr: str) -> str:
    return f"""SELECT s.customer_id, h.label, s.prob_alive, s.x, r, alpha, a, b,
         greatest({days_expr} - s.T_cal, 0.0) AS t, s.T_cal FROM alive s, params, horizons h"""


_FORECAST = """horizons AS (SELECT * FROM (VALUES ('01yr', 365.0), ('03yr', 1095.0), ('05yr', 1825.0),
                                        ('07yr', 2555.0), ('10yr', 3650.0), ('20yr', 7300.0)) v(label, days)),
hz AS (""" + _horizon_rows("h.days") + """),
hz2 AS (SELECT *, t / (alpha + T_cal + t) AS z,
              ceil((r + x) * t / (alpha + T_cal) + 12 * sqrt(((r + x) * t / (alpha + T_cal)) / (1 - t / (alpha + T_cal + t)))
                   + 30 / (1 - t / (alpha + T_cal + t))) AS n_terms FROM hz WHERE t > 0),
terms AS (
  SELECT customer_id, label, prob_alive, n,
         exp((r + x) * ln(1 - z) + n * ln(z) + lgamma(r + x + n) - lgamma(r + x) - lgamma(n + 1)) AS pn,
         exp(lgamma(b + x + n + 1) - lgamma(b + x + 1) - lgamma(a + b + x + n + 1) + lgamma(a + b + x + 1)) AS wn
  FROM hz2, generate_series(1, CAST(n_terms AS BIGINT)) g(n)),
terms2 AS (
  SELECT *, 1.0 + sum(wn) OVER (PARTITION BY customer_id, label ORDER BY n ROWS UNBOUNDED PRECEDING) - wn AS sn
  FROM terms),
forecast AS (
  SELECT a.customer_id, h.label,
         coalesce((SELECT max(prob_alive) * sum(pn * sn) FROM terms2 t
                   WHERE t.customer_id = a.customer_id AND t.label = h.label), 0.0) AS e
  FROM alive a, horizons h),
wide AS (
  SELECT customer_id,
         max(e) FILTER (WHERE label = '01yr') AS future_orders_01yr, max(e) FILTER (WHERE label = '03yr') AS future_orders_03yr,
         max(e) FILTER (WHERE label = '05yr') AS future_orders_05yr, max(e) FILTER (WHERE label = '07yr') AS future_orders_07yr,
         max(e) FILTER (WHERE label = '10yr') AS future_orders_10yr, max(e) FILTER (WHERE label = '20yr') AS future_orders_20yr
  FROM forecast GROUP BY customer_id)"""

_VALUE = """clv AS (
  SELECT a.customer_id AS CustomerID, a.first AS FirstPurchase, round(1.0 - a.prob_alive, 2) AS ChurnProb,
         a.sales + w.future_orders_20yr AS Total_CLV_20yr,
         a.sales + w.future_orders_20yr * a.sales / (a.x + 1) AS clv_monetary
  FROM alive a JOIN wide w USING (customer_id)),
cuts AS (SELECT quantile_cont(Total_CLV_20yr, 0.9) AS c90, quantile_cont(Total_CLV_20yr, 0.7) AS c70,
                quantile_cont(Total_CLV_20yr, 0.5) AS c50 FROM clv),
segments AS (
  SELECT CustomerID, FirstPurchase, ChurnProb, Total_CLV_20yr,
         CASE WHEN Total_CLV_20yr >= c90 THEN 'Premium' WHEN Total_CLV_20yr >= c70 THEN 'High Value'
              WHEN Total_CLV_20yr >= c50 THEN 'Medium Value' ELSE 'Low Value' END AS CLV_Segment
  FROM clv, cuts)"""

_MODEL_CHAIN = ",\n".join([_PARAMS, _LOG, _SUMMARY, _ALIVE])
_VALUE_CHAIN = ",\n".join([_MODEL_CHAIN, _FORECAST, _VALUE])

PURCHASE_LOG = _with(_LOG) + "SELECT * FROM log"

CUSTOMER_SUMMARY = _with(_LOG, _SUMMARY) + "SELECT * FROM summary"

PROB_ALIVE = _with(_MODEL_CHAIN) + "SELECT customer_id, prob_alive FROM alive"

CHURN_PROBABILITY = _with(_MODEL_CHAIN) + "SELECT customer_id, round(1.0 - prob_alive, 2) AS ChurnProb FROM alive"

PURCHASE_LOG_LIKELIHOOD = _with(_MODEL_CHAIN) + """
SELECT any_value(r) AS r, any_value(alpha) AS alpha, any_value(a) AS a, any_value(b) AS b,
       CAST(count(*) AS BIGINT) AS customers,
       sum(lgamma(r + x) - lgamma(r) + lgamma(b + x + 1) - lgamma(b) - lgamma(a + b + x + 1) + lgamma(a + b)
           + r * ln(alpha) - (r + x) * ln(alpha + T_cal)
           + ln(1 + exp(ln(a / (b + x)) + (r + x) * ln((alpha + T_cal) / (alpha + t_x))))) AS loglik
FROM summary, params"""

EXPECTED_ORDERS = _with(_VALUE_CHAIN) + """
SELECT customer_id, future_orders_01yr, future_orders_03yr, future_orders_05yr, future_orders_07yr,
       future_orders_10yr FROM wide"""

SCORE_CUSTOMERS = _with(_VALUE_CHAIN) + """
SELECT a.customer_id, a.first, a.x, a.t_x, a.T_cal, a.litt, a.sales, a.sales_x, a.prob_alive,
       future_orders_01yr, future_orders_03yr, future_orders_05yr, future_orders_07yr, future_orders_10yr
FROM alive a JOIN wide USING (customer_id)"""

LIFETIME_VALUE = _with(_VALUE_CHAIN) + "SELECT CustomerID, FirstPurchase, ChurnProb, Total_CLV_20yr FROM clv"

LIFETIME_VALUE_MONETARY = _with(_VALUE_CHAIN) + \
    "SELECT CustomerID, FirstPurchase, ChurnProb, clv_monetary AS Total_CLV_20yr FROM clv"

VALUE_SEGMENTS = _with(_VALUE_CHAIN) + "SELECT * FROM segments"

CLV_SEGMENTS_AT_START = VALUE_SEGMENTS

SEGMENT_SUMMARY = _with(_VALUE_CHAIN) + """
SELECT CLV_Segment, CAST(count(*) AS BIGINT) AS customers, avg(ChurnProb) AS avg_churn_prob,
       sum(Total_CLV_20yr) AS total_clv, min(Total_CLV_20yr) AS min_clv, max(Total_CLV_20yr) AS max_clv
FROM segments GROUP BY CLV_Segment"""

PUBLISH_SEGMENTS = _with(_VALUE_CHAIN) + """
SELECT CustomerID, FirstPurchase, ChurnProb, Total_CLV_20yr AS Total_CLV, CLV_Segment FROM segments"""

_CLEAN_VALUE_CHAIN = ",\n".join([_CLEAN_CHAIN, _PARAMS, _CLEAN_LOG, _SUMMARY, _ALIVE, _FORECAST, _VALUE])

CLEAN_ORDER_SEGMENTS = _with(_CLEAN_VALUE_CHAIN) + "SELECT * FROM segments"

CHURN_BY_FIRST_CATEGORY = _with(_CLEAN_VALUE_CHAIN, _LINES, _LINE_FEATS, _ORDER_FEATS, _PROFILES,
                                _FEATURES_CLEAN) + """
SELECT f.first_product_category, CAST(count(*) AS BIGINT) AS customers, avg(s.ChurnProb) AS avg_churn_prob,
       avg(s.Total_CLV_20yr) AS avg_clv_20yr
FROM features f JOIN segments s ON f.customer_id = s.CustomerID GROUP BY f.first_product_category"""

REPEAT_ORDER_CURVE = _with(_CLEAN_CHAIN, _CLEAN_LOG, _LINES, _LINE_FEATS) + """
, dates AS (SELECT DISTINCT customer_id, purchase_date FROM log),
ranked AS (SELECT *, lead(purchase_date) OVER w AS next_date, row_number() OVER w AS place FROM dates
           WINDOW w AS (PARTITION BY customer_id ORDER BY purchase_date)),
waits AS (SELECT first_product_category AS category, next_date IS NOT NULL AS again,
                 date_diff('day', purchase_date, coalesce(next_date, (SELECT max(purchase_date) FROM log))) AS days
          FROM ranked LEFT JOIN line_feats USING (customer_id) WHERE place = 1),
steps AS (SELECT r.category, r.days, r.returned,
                 (SELECT count(*) FROM waits w WHERE w.category IS NOT DISTINCT FROM r.category AND w.days >= r.days) AS at_risk
          FROM (SELECT category, days, count(*) AS returned FROM waits WHERE again GROUP BY ALL) r)
SELECT category AS first_product_category, CAST(days AS INTEGER) AS days, at_risk, returned,
       1 - product(1 - returned / at_risk) OVER (PARTITION BY category ORDER BY days) AS share_returned
FROM steps"""

EXTRACT_WAREHOUSE_ORDERS = """
SELECT * FROM warehouse_orders WHERE order_value > 0 AND NOT isnan(order_value)"""

VALIDATE_TABLE = """
SELECT CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE order_id IS NULL OR cust_code IS NULL OR order_timestamp IS NULL
            OR order_value IS NULL OR isnan(order_value) OR gross_margin IS NULL OR isnan(gross_margin)
            OR discount_value IS NULL OR isnan(discount_value)) AS BIGINT) AS rows_with_missing,
       CAST(count(*) FILTER (WHERE order_value <= 0) AS BIGINT) AS nonpositive_values
FROM warehouse_orders WHERE order_value > 0 AND NOT isnan(order_value)"""

ORDERS_CSV_ROUNDTRIP = PREPARE_ORDERS

STREAM_PREPARED_ORDERS = _with(_STAGED) + """
SELECT order_id, customer_id, order_timestamp, CAST(order_timestamp AS DATE) AS order_date, order_revenue,
       order_discount_value, loaded_at AS first_loaded_at
FROM staged QUALIFY row_number() OVER (PARTITION BY order_id
                                       ORDER BY loaded_at, order_timestamp, order_revenue NULLS LAST) = 1"""

STREAM_NEW_CUSTOMERS = NEW_CUSTOMERS

STREAM_CUSTOMER_SUMMARY = CUSTOMER_SUMMARY

BY_QUERY = {n.lower(): v for n, v in list(globals().items())
            if n.isupper() and not n.startswith("_") and isinstance(v, str) and "SELECT" in v}
