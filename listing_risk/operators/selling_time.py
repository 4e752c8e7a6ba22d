"""How long properties stay on the market, by their risk labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listing_risk.operators.flags import tag_red_flags


def time_on_market(listings: DataFrame, gone_after_days: int = 90) -> DataFrame:
    """``address, labels, days, sold``: one row for each address, by its first and last sighting.

    A property counts as sold once it hasn't been seen for more than ``gone_after_days`` before the
    newest listing. Its labels are those of any of its descriptions; ``Clean`` only counts alone. Rows
    without an address or a valid time are left out.
    """
    seen = F.col("ingested_at").try_cast("timestamp_ntz")
    rows = tag_red_flags(listings).select("address", seen.alias("seen"), F.split("climate_red_flags", ", ").alias("flags"))
    dated = rows.where(F.col("address").isNotNull() & F.col("seen").isNotNull())
    # there are only a few combinations of labels, so the set stays small however often a property is listed
    properties = dated.groupBy("address").agg(F.min("seen").alias("first"), F.max("seen").alias("last"), F.collect_set("flags").alias("flags"))
    newest = dated.agg(F.max("seen")).scalar()
    found = F.array_remove(F.array_distinct(F.flatten("flags")), "N/A")
    labels = F.when(F.size(found) > 1, F.array_remove(found, "Clean")).otherwise(found)
    days = F.extract(F.lit("DAY"), F.col("last") - F.col("first")).cast("bigint")
    sold = newest - F.col("last") > F.make_dt_interval(F.lit(gone_after_days))
    return properties.select("address", labels.alias("labels"), days.alias("days"), sold.alias("sold"))


def selling_time_by_risk(listings: DataFrame) -> DataFrame:
    """``label, properties, sold, median_days``: when half of the properties with a label are sold.

    Leaving out those still listed would make selling look faster than it is. So the share still
    unsold is followed from day to day, each property counting for as long as it was watched (the
    Kaplan-Meier estimate). The median is null where over half are still unsold at the end.
    """
    carried = time_on_market(listings).select(F.explode("labels").alias("label"), "days", "sold")
    by_day = carried.groupBy("label", "days").agg(F.count("*").alias("n"), F.count_if("sold").alias("gone"))
    later = Window.partitionBy("label").orderBy(F.desc("days"))
    watched = by_day.withColumn("unsold", 1 - F.col("gone") / F.sum("n").over(later))
    until = Window.partitionBy("label").orderBy("days")
    left = watched.withColumn("share", F.product("unsold").over(until))
    return left.groupBy("label").agg(
        F.sum("n").alias("properties"),
        F.sum("gone").alias("sold"),
        F.min(F.when(F.col("share") <= 0.5 + 1e-9, F.col("days"))).alias("median_days"),
    )
