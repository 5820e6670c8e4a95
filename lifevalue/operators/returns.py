"""How soon first-time buyers order again."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def repeat_order_curve(events: DataFrame, first_products: DataFrame) -> DataFrame:
    """Share of customers who ordered again within so many days, by category of their first product.

    A Kaplan-Meier estimate: customers still waiting at the end of the purchase
    log count for as long as they were seen.  Days without a second order have no
    row, customers without a known category form one group, and an empty log gives no rows.
    """
    end = events.agg(F.max("purchase_date")).first()[0]
    dates = Window.partitionBy("customer_id").orderBy("purchase_date")
    waits = (events.select("customer_id", "purchase_date").distinct()
             .withColumns({"_next": F.lead("purchase_date").over(dates), "_place": F.row_number().over(dates)})
             .where(F.col("_place") == 1)
             .select("customer_id", F.col("_next").isNotNull().alias("_again"),
                     F.datediff(F.coalesce("_next", F.lit(end).cast("date")), "purchase_date").alias("days")))
    # From here on rows are groups and days, however many customers there are.
    by_day = (waits.join(first_products.select("customer_id", "first_product_category"), "customer_id", "left")
              .groupBy("first_product_category", "days")
              .agg(F.count(F.lit(1)).alias("_waited"), F.count_if("_again").alias("returned")))
    group = Window.partitionBy("first_product_category")
    later = group.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = group.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stays = F.lit(1.0) - F.col("returned") / F.col("at_risk")
    return (by_day.withColumn("at_risk", F.sum("_waited").over(later)).where(F.col("returned") > 0)
            .select("first_product_category", "days", "at_risk", "returned",
                    (F.lit(1.0) - F.product(stays).over(earlier)).alias("share_returned")))
