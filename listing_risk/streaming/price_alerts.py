"""Price-drop alerts that stay right while listings arrive in any order.

Every batch adds its sightings to a stored table, and then compares only the addresses it holds: once
as they were known before the batch, once as they are known now. What differs is stored as the batch's
changes: alerts that are new or corrected, and alerts that a late sighting proves wrong.

Both tables have one folder for each batch. A batch that was cut short replaces its own folders when it
runs again and reads no later ones, so no alert is lost or raised twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listing_risk.functions.price import clean_price
from listing_risk.streaming.incremental import batch_folder

ALERT = T.StructType(
    [
        T.StructField("address", T.StringType()),
        T.StructField("previous_price", T.IntegerType()),
        T.StructField("price", T.IntegerType()),
        T.StructField("previous_seen_at", T.StringType()),
        T.StructField("seen_at", T.StringType()),
    ]
)
SIGHTING = "address string, seen_at string, price int, batch int"
CHANGE = "address string, seen_at string, alert struct<previous_price:int,price:int,previous_seen_at:string>, batch int"


def lowest_prices(listings: DataFrame) -> DataFrame:
    """``address, seen_at, price``: the lowest positive price of each address at each time.

    Rows without an address, a time or such a price are left out.
    """
    rows = listings.select("address", F.col("ingested_at").alias("seen_at"), clean_price(F.col("price_str")).alias("price"))
    usable = F.col("address").isNotNull() & F.col("seen_at").try_cast("timestamp_ntz").isNotNull() & (F.col("price") > 0)
    return rows.where(usable).groupBy("address", "seen_at").agg(F.min("price").alias("price"))


def with_sightings_before(sightings: DataFrame, *columns: str) -> DataFrame:
    """Add ``before_<column>``: the greatest value of each column among earlier sightings of the address.

    The columns hold structs that start with the time, so the greatest value is the latest sighting's.
    Sightings are put in order within a day, and then the days among themselves. So an address that is
    seen very often spreads over many tasks.
    """
    earlier_today = Window.partitionBy("address", "day").orderBy("at", "seen_at").rowsBetween(Window.unboundedPreceding, -1)
    earlier_days = Window.partitionBy("address").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    dated = sightings.withColumn("day", F.to_date("at"))
    days = dated.groupBy("address", "day").agg(*(F.max(name).alias(name) for name in columns))
    days = days.select("address", "day", *(F.max(name).over(earlier_days).alias(f"day_{name}") for name in columns))
    today = dated.withColumns({f"today_{name}": F.max(name).over(earlier_today) for name in columns})
    latest = {f"before_{name}": F.coalesce(f"today_{name}", f"day_{name}") for name in columns}
    return today.join(days, ["address", "day"]).withColumns(latest)


def changed_alerts(sightings: DataFrame, batch_id: int) -> DataFrame:
    """The alerts that a batch changes, given all sightings of its addresses up to and including it.

    ``alert`` is null where an alert is withdrawn.
    """
    known = F.min(F.when(F.col("batch") < batch_id, F.col("price")))
    at = F.col("seen_at").try_cast("timestamp_ntz").alias("at")
    prices = sightings.groupBy("address", "seen_at").agg(known.alias("old_price"), F.min("price").alias("new_price"))
    old = F.when(F.col("old_price").isNotNull(), F.struct(at, "seen_at", F.col("old_price").alias("price")))
    new = F.struct(at, "seen_at", F.col("new_price").alias("price"))
    ordered = with_sightings_before(prices.select("address", "seen_at", at, old.alias("old"), new.alias("new")), "old", "new")

    def alert(name: str):
        last, this = F.col(f"before_{name}"), F.col(name)
        values = F.struct(last["price"].alias("previous_price"), this["price"].alias("price"), last["seen_at"].alias("previous_seen_at"))
        return F.when(this["price"] < last["price"], values)

    return ordered.where(~alert("old").eqNullSafe(alert("new"))).select("address", "seen_at", alert("new").alias("alert"))


def raise_alerts(listings: DataFrame, batch_id: int, folder: str) -> None:
    """Add one batch of listings to ``folder/sightings``, and the alerts it changes to ``folder/changes``."""
    spark = listings.sparkSession
    lowest_prices(listings).write.mode("overwrite").parquet(batch_folder(f"{folder}/sightings", batch_id))
    stored = spark.read.schema(SIGHTING).parquet(f"{folder}/sightings").where(F.col("batch") <= batch_id)
    arrived = stored.where(F.col("batch") == batch_id).select("address").distinct()
    changes = changed_alerts(stored.join(arrived, "address", "left_semi"), batch_id)
    changes.write.mode("overwrite").parquet(batch_folder(f"{folder}/changes", batch_id))


def standing_alerts(changes: DataFrame) -> DataFrame:
    """The alerts that hold after all changes: the last word on each sighting, unless it withdraws the alert."""
    last = changes.groupBy("address", "seen_at").agg(F.max_by("alert", "batch").alias("alert"))
    return last.where(F.col("alert").isNotNull()).select("address", "alert.previous_price", "alert.price", "alert.previous_seen_at", "seen_at")
