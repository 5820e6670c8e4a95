"""Explicit schemas of the raw extracts.

Reading with a fixed schema avoids type inference on every read and makes a
schema change in the source fail loudly instead of silently changing types.
"""

from pyspark.sql import types as T

_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(18, 2)

STAGED_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_timestamp", _TS),
    T.StructField("order_revenue", _MONEY),
    T.StructField("order_discount_value", _MONEY),
    T.StructField("is_gift_card_used", T.IntegerType()),
    T.StructField("total_tip_received", _MONEY),
    T.StructField("loaded_at", _TS),
])

ORDER_LINES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("line_number", T.IntegerType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_timestamp", _TS),
    T.StructField("product_sku", T.StringType()),
    T.StructField("product_title", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", _MONEY),
])

# The fifteen membership attributes, in the order the feature table shows them.
PROFILE_ATTRIBUTES = [
    "position_level_standard_job_title", "industry_category", "gender",
    "hr_department_size", "degree_type", "membership_type", "membership_subtype",
    "customer_segment", "membership_status", "customer_type", "company_size",
    "job_function", "certification_status", "job_title", "member_segment",
]

MEMBER_PROFILES = T.StructType(
    [T.StructField("customer_id", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in PROFILE_ATTRIBUTES]
    + [T.StructField("profile_updated_at", _TS)]
)

ENTERPRISE_TXNS = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("account_name", T.StringType()),
    T.StructField("transaction_date", _TS),
    T.StructField("amount", _MONEY),
])

WAREHOUSE_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("cust_code", T.StringType()),
    T.StructField("order_timestamp", _TS),
    T.StructField("order_value", T.DoubleType()),
    T.StructField("gross_margin", T.DoubleType()),
    T.StructField("discount_value", T.DoubleType()),
])

# Prepared (staged, sanitized, dated) orders: the hand-off format between stages.
PREPARED_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_timestamp", _TS),
    T.StructField("order_date", T.DateType()),
    T.StructField("order_revenue", _MONEY),
    T.StructField("order_discount_value", _MONEY),
])

SEGMENTS = T.StructType([
    T.StructField("CustomerID", T.StringType()),
    T.StructField("FirstPurchase", T.DateType()),
    T.StructField("ChurnProb", T.DoubleType()),
    T.StructField("Total_CLV_20yr", T.DoubleType()),
    T.StructField("CLV_Segment", T.StringType()),
])

MATCHES = T.StructType([
    T.StructField("early_customer_id", T.StringType()),
    T.StructField("similar_reference_customer_id", T.StringType()),
])

TABLES = {
    "staged_orders": STAGED_ORDERS,
    "order_lines": ORDER_LINES,
    "member_profiles": MEMBER_PROFILES,
    "enterprise_txns": ENTERPRISE_TXNS,
    "warehouse_orders": WAREHOUSE_ORDERS,
}
