"""Imputation and encoding of the feature table into a numeric matrix.

Every statistic (modes, medians, levels, codes, means and deviations) is
fitted over all featured customers before any cohort split.  Modes, medians
and scales are a handful of numbers.  Category levels stay in a table and join
the customers, so a column may have any number of them.
"""

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lifevalue.functions.ranking import dense_codes, exact_quantiles_by_column

MODE_COLUMNS = [
    "position_level_standard_job_title", "industry_category", "gender", "hr_department_size",
    "degree_type", "membership_type", "membership_subtype", "customer_segment", "membership_status",
    "customer_type", "company_size", "job_function", "first_product_category", "is_free",
]
MEDIAN_COLUMNS = ["num_free", "first_basket_size", "package_count", "first_order_value",
                  "first_order_discount_value"]
CONSTANT_COLUMNS = ["first_product", "certification_status", "job_title"]
ONE_HOT_COLUMNS = MODE_COLUMNS + ["is_bundle", "num_bundle", "num_subscription"]
LABEL_COLUMNS = CONSTANT_COLUMNS
SCALED_COLUMNS = ["num_free", "first_basket_size", "package_count", "first_order_value"]
PASSTHROUGH_COLUMNS = ["first_order_discount_value", "is_subscription", "first_order_day_of_week",
                       "first_order_hour_of_day"]
DROPPED_COLUMNS = ["member_segment"]
SPREAD = 64
#: Levels of all columns together that every task can hold.
SMALL_LEVELS = 100_000


def fit_modes(df: DataFrame, cols) -> dict:
    """Most frequent non-null value per column; a tie goes to the smallest value."""
    row = df.agg(*[F.mode(c, deterministic=True).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def impute_mode(df: DataFrame, cols=MODE_COLUMNS) -> DataFrame:
    modes = fit_modes(df, cols)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
                           for c, v in modes.items() if v is not None})


def impute_median(df: DataFrame, cols=MEDIAN_COLUMNS) -> DataFrame:
    """Fill nulls (and NaN) with the column's exact median; columns come back as double."""
    meds = exact_quantiles_by_column(df, cols, [0.5])
    out = {}
    for c in cols:
        v = F.col(c).cast("double")
        v = F.when(F.isnan(v), F.lit(None)).otherwise(v)
        m = meds[c][0]
        out[c] = F.coalesce(v, F.lit(m)) if m is not None else v
    return df.withColumns(out)


def impute_constant(df: DataFrame, cols=CONSTANT_COLUMNS, value: str = "Unknown") -> DataFrame:
    return df.fillna(value, subset=list(cols))


def _values(df: DataFrame, cols) -> DataFrame:
    """``(customer_id, column, number, level)``: one row per customer and column.

    ``level`` is the value as text, whole numbers without decimals; ``number``
    sorts numeric columns and is null for text.
    """
    rows = []
    for c in cols:
        v, dtype = F.col(c), df.schema[c].dataType
        number, text = F.lit(None).cast("double"), v.cast("string")
        if not isinstance(dtype, T.StringType):
            number = v.cast("double")
            whole = number == F.floor(number)
            text = F.when(whole, v.cast("long").cast("string")).otherwise(text)
        rows.append(F.struct(F.lit(c).alias("column"), number.alias("number"), text.alias("level")))
    return df.select("customer_id", F.inline(F.array(*rows)))


def fit_levels(df: DataFrame, cols) -> DataFrame:
    """``(column, level, code)``: the distinct non-null values of each column.

    Codes count from 0 in the order of the column's own type.
    """
    return dense_codes(_values(df, cols), ["number", "level"], by="column").drop("number")


def one_hot_long(df: DataFrame, cols=ONE_HOT_COLUMNS) -> DataFrame:
    """``(customer_id, feature, value)``: one row per customer and level, each column's lowest level left out.

    There are few columns and many customers, so both sides also join on a
    part of the customers, which spreads each column over ``SPREAD`` tasks.
    """
    levels = fit_levels(df, cols).where(F.col("code") > 0).select(
        "column", F.col("level").alias("_level"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("_part"))
    values = _values(df, cols).withColumn("_part", F.pmod(F.hash("customer_id"), F.lit(SPREAD)))
    return values.join(levels, ["column", "_part"]).select(
        "customer_id", F.concat_ws("_", "column", "_level").alias("feature"),
        F.col("level").eqNullSafe(F.col("_level")).cast("int").alias("value"))


def label_encode(df: DataFrame, cols=LABEL_COLUMNS) -> DataFrame:
    """Replace each column by the 0-based rank of its value among the column's distinct values.

    All columns are ranked in one pass: their values are stacked into
    ``(column, value)`` pairs and numbered by ``dense_codes`` per column.
    """
    cols = list(cols)
    stacked = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("_k"), F.col(c).alias("_v")) for c in cols])))
    codes = dense_codes(stacked, "_v", out="_code", by="_k").cache()
    out = df
    for c in cols:
        m = codes.where(F.col("_k") == c).select(F.col("_v").alias(c), "_code")
        out = out.join(m, c, "left").withColumn(c, F.col("_code")).drop("_code")
    return out


def fit_scaling(df: DataFrame, cols) -> dict:
    row = df.agg(*[x for c in cols for x in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))]).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def standardize(df: DataFrame, cols=SCALED_COLUMNS) -> DataFrame:
    """Z-scores with the population deviation; a constant column becomes 0."""
    stats = fit_scaling(df, cols)
    out = {}
    for c, (m, s) in stats.items():
        v = F.col(c).cast("double")
        out[c] = F.lit(0.0) if not s else (v - F.lit(m)) / F.lit(s)
        if m is None:
            out[c] = v
    return df.withColumns(out)


def prepared_features(features: DataFrame) -> DataFrame:
    """Drop the segment column and impute: modes, medians and the constant ``Unknown``."""
    df = features.drop(*DROPPED_COLUMNS)
    df = impute_mode(df)
    df = impute_median(df)
    return impute_constant(df)


def feature_matrix(features: DataFrame, scaled=SCALED_COLUMNS) -> DataFrame:
    """``(customer_id, features)``: every encoded feature packed into one vector per customer.

    ``features`` holds one row per customer and should be materialised
    (checkpointed or written), because each fitted statistic reads it once.
    The vector holds, in order, the four passthrough columns, the three label
    codes, the four numeric columns and one indicator per level of the one-hot
    columns but their lowest, in the order of ``fit_levels``.  ``scaled`` names
    those of the first eleven that become z-scores; label codes of a column
    with many values otherwise weigh more than all else in a distance.
    """
    df = prepared_features(features)
    coded = LABEL_COLUMNS + ONE_HOT_COLUMNS
    levels = fit_levels(df, coded).checkpoint()
    sizes = {r["column"]: r["count"] for r in levels.groupBy("column").count().collect()}
    values = _values(df, coded)
    if sum(sizes.values()) <= SMALL_LEVELS:
        found = values.join(F.broadcast(levels), ["column", "level"])
    else:
        # One level may hold nearly all customers, so both sides join on a part of the customers too.
        parts = levels.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
        found = values.withColumn("_part", F.pmod(F.hash("customer_id"), F.lit(SPREAD))).join(
            parts.hint("merge"), ["column", "level", "_part"])
    codes = found.groupBy("customer_id").agg(*[F.max(F.when(F.col("column") == c, F.col("code"))).alias(c) for c in coded])
    df = standardize(df.drop(*coded).join(codes, "customer_id", "left"), scaled)

    # The encoder leaves out the last category: that of the lowest level and of nulls.
    hot = [c for c in ONE_HOT_COLUMNS if sizes.get(c, 0) > 1]
    last = {c: F.lit(sizes[c] - 1) for c in hot}
    numbers = PASSTHROUGH_COLUMNS + LABEL_COLUMNS + SCALED_COLUMNS
    # The number of categories goes along with each column, so that the encoder needn't count them in another pass.
    category = {c: F.when(F.col(c) > 0, F.col(c) - 1).otherwise(last[c]).cast("double") for c in hot}
    df = df.select("customer_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in numbers],
                   *[v.alias(c, metadata={"ml_attr": {"type": "nominal", "num_vals": sizes[c]}}) for c, v in category.items()])
    vectors = [f"{c}_levels" for c in hot]
    if hot:
        df = OneHotEncoder(inputCols=hot, outputCols=vectors).fit(df).transform(df)
    return VectorAssembler(inputCols=numbers + vectors, outputCol="features").transform(df).select(
        "customer_id", "features")
