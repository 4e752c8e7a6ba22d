"""Data-quality and ingestion reports over bronze, observations and model logs.

Duplicate reports count in two aggregation steps (per file first, then per record), each
partially aggregated inside tasks, so even a record copied into a third of all files moves
only one small partial row per task through each shuffle.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listing_risk.functions import price_steps
from listing_risk.functions.flags import tag_flags
from listing_risk.functions.region import is_fsa, postal_fsa
from listing_risk.functions.replies import reply_to_flags
from listing_risk.functions.text import strip_ws
from listing_risk.operators.flags import call_description
from listing_risk.schemas import LISTING_COLUMNS

#: How many values a price, a 32-bit integer, can have.
PRICE_RANGE = 1 << 32


def rows_per_key(df: DataFrame, key: str, name: str) -> DataFrame:
    """Rows per distinct ``key`` value, repeated rows included."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def snapshot_counts(
    df: DataFrame, by: str, array_column: str | None = None, name: str = "count"
) -> DataFrame:
    """Ingestion counts per ``by`` value: rows, or with ``array_column`` the elements of that
    array summed (0 for null or empty), as column ``name``."""
    if array_column is None:
        return rows_per_key(df, by, name)
    size = F.coalesce(F.array_size(F.col(array_column)), F.lit(0)).cast("bigint")
    return df.groupBy(by).agg(F.sum(size).alias(name))


def features_per_document(docs: DataFrame) -> DataFrame:
    """``file_name, features``: daily records per climate response, 0 when none."""
    return docs.select(
        "file_name", F.coalesce(F.array_size(F.col("features.id")), F.lit(0)).cast("bigint").alias("features")
    )


def _copies(df: DataFrame, keys: list[str], source: str, sources_name: str) -> DataFrame:
    per_source = df.groupBy(*keys, source).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_source.groupBy(*keys).agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias(sources_name)
    )
    return per_key.where(F.col("copies") > 1)


def duplicate_listing_rows(listings: DataFrame) -> DataFrame:
    """Listing records stored more than once: the record, its copies and the files holding it.

    Few records repeat, so their hashes are counted first, and only records whose hash repeats are
    grouped by their full text.
    """
    marked = listings.withColumn("_hash", F.xxhash64(*LISTING_COLUMNS))
    repeated = marked.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    suspects = marked.join(repeated, "_hash", "left_semi")
    return _copies(suspects, list(LISTING_COLUMNS), "file_name", "files")


def duplicate_climate_days(obs: DataFrame) -> DataFrame:
    """Station-days delivered more than once: copies and the responses they came in."""
    return _copies(obs, ["station_id", "local_date"], "file_name", "documents")


def climate_null_report(obs: DataFrame) -> DataFrame:
    """Per station: observations, and those missing a high temperature or precipitation."""
    return obs.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_if(F.col("max_temp").isNull()).alias("null_max_temp"),
        F.count_if(F.col("precip").isNull()).alias("null_precip"),
    )


def unmatched_listings(listings: DataFrame, stats: DataFrame) -> DataFrame:
    """Listings the region join loses, with ``no postal code`` or ``no climate`` as reason.

    An anti join against the broadcast area list (at most 6,760 FSA values).
    """
    areas = stats.select("fsa_link").where(is_fsa(F.col("fsa_link")))
    keyed = listings.select("address", postal_fsa(F.col("address")).alias("fsa"))
    lost = keyed.join(F.broadcast(areas), keyed["fsa"] == areas["fsa_link"], "left_anti")
    reason = F.when(F.col("fsa").isNull(), F.lit("no postal code")).otherwise(F.lit("no climate"))
    return lost.select("address", "fsa", reason.alias("reason"))


def scraped_fsa_agreement(listings: DataFrame) -> DataFrame:
    """How often the stored scraper token equals the real postal area of the address."""
    area = postal_fsa(F.col("address"))
    return listings.agg(
        F.count(F.lit(1)).alias("listings"),
        F.count(area).alias("with_postal"),
        F.count_if(F.col("fsa") == area).alias("token_matches"),
    )


def model_error_summary(calls: DataFrame) -> DataFrame:
    """Failed model calls per model and error message."""
    failed = calls.where(F.col("error").isNotNull())
    return failed.groupBy("model", "error").agg(F.count(F.lit(1)).alias("calls"))


def _label_set(flags):
    pieces = F.filter(F.transform(F.split(flags, ","), lambda p: F.lower(strip_ws(p))), lambda p: p != "")
    return F.array_sort(F.array_distinct(pieces))


def lexicon_model_agreement(calls: DataFrame) -> DataFrame:
    """Per successful call: lexicon flags of its description, the model's cleaned flags, and
    whether both give the same set of labels (trimmed, lower-cased, order ignored)."""
    ok = calls.where(F.col("error").isNull())
    compared = ok.select(
        "call_id",
        tag_flags(call_description(F.col("messages"))).alias("lexicon_flags"),
        reply_to_flags(F.col("message.content"), F.col("error")).alias("model_flags"),
    )
    same = _label_set(F.col("lexicon_flags")) == _label_set(F.col("model_flags"))
    return compared.withColumn("agree", F.coalesce(same, F.lit(False)))


def approx_price_quantiles(listings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per postal area: listings with a price, and approximate quartiles of price.

    ``percentile_approx`` keeps a bounded sketch per task and area; the rank error is at most
    ``1 / accuracy`` of the area's rows.
    """
    priced = listings.where(F.col("fsa").isNotNull() & F.col("price").isNotNull())
    quartiles = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    stats = priced.groupBy("fsa").agg(F.count(F.lit(1)).alias("listings"), quartiles.alias("_q"))
    return stats.select(
        "fsa",
        "listings",
        F.col("_q")[0].cast("int").alias("p25"),
        F.col("_q")[1].cast("int").alias("p50"),
        F.col("_q")[2].cast("int").alias("p75"),
    )


def approx_distinct_addresses(listings: DataFrame, precision: int = 14) -> DataFrame:
    """Per postal area: rows, and an estimate of distinct addresses.

    The sketch has 2^``precision`` registers, which keeps small areas nearly exact.

    The estimate is capped at the row count, which it can never truly exceed.
    """
    keyed = listings.where(F.col("fsa").isNotNull())
    stats = keyed.groupBy("fsa").agg(
        F.count(F.lit(1)).alias("rows"), F.hll_sketch_estimate(F.hll_sketch_agg("address", precision)).alias("_distinct")
    )
    return stats.select("fsa", "rows", F.least(F.col("_distinct"), F.col("rows")).alias("addresses"))


def _microseconds(local: Column) -> Column:
    """Microseconds from 1970 to a time without zone, as a decimal; unlike a conversion to UTC, always in order."""
    seconds = F.datediff(local, F.lit("1970-01-01")).cast("bigint") * 86_400 + F.hour(local) * 3_600 + F.minute(local) * 60
    return ((seconds + F.date_part(F.lit("SECOND"), local)) * 1_000_000).cast("decimal(20,0)")


def _price_in(time_and_price: Column) -> Column:
    return (F.pmod(time_and_price, F.lit(PRICE_RANGE)) - PRICE_RANGE // 2).cast("int")


def listing_price_history(listings: DataFrame) -> DataFrame:
    """Per property (address, exact text): how often it was listed, when it was first and
    last seen, its first, latest and lowest parsed price, and the change from first to latest.

    Listings reappear across snapshots, sometimes at a lower price. ``first``/``latest`` go
    by ingestion time (ties broken by price) among rows with a readable time; rows without a
    parsed price are counted but carry no price. One aggregation, partial per task, so a
    much-relisted property costs no more than any other.
    """
    seen = F.col("ingested_at").try_cast("timestamp_ntz")
    # Time and price as one number, as Spark only aggregates by hashing when a group's state has a fixed size.
    priced = _microseconds(seen) * F.lit(PRICE_RANGE).cast("decimal(10,0)") + F.col("price") + F.lit(PRICE_RANGE // 2)
    history = listings.groupBy("address").agg(
        F.count(F.lit(1)).alias("listings"),
        F.min(seen).alias("first_seen"),
        F.max(seen).alias("last_seen"),
        _price_in(F.min(priced)).alias("first_price"),
        _price_in(F.max(priced)).alias("latest_price"),
        F.min("price").alias("lowest_price"),
    )
    return history.withColumn("price_change", F.col("latest_price") - F.col("first_price"))


def snapshot_lateness(listings: DataFrame) -> DataFrame:
    """Per snapshot file: its named save minute, the ingestion times of its records, and how
    many minutes the newest record lies before the minute in its name (late files)."""
    name_minute = r"_([0-9]{4})([0-9]{2})([0-9]{2})_([0-9]{2})([0-9]{2})(?: \([0-9]+\))?\.json$"
    minute = F.regexp_replace(
        F.regexp_extract(F.col("file_name"), name_minute, 0), name_minute, "$1-$2-$3 $4:$5:00"
    ).try_cast("timestamp_ntz")
    seen = F.col("ingested_at").try_cast("timestamp_ntz")
    per_file = listings.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("listings"),
        F.min(seen).alias("first_ingested"),
        F.max(seen).alias("last_ingested"),
    )
    named = per_file.withColumn("named_minute", minute)
    lag = F.timestamp_diff("MICROSECOND", F.col("last_ingested"), F.col("named_minute")) / 60_000_000
    return named.select(
        "file_name", "named_minute", "listings", "first_ingested", "last_ingested",
        F.floor(lag).cast("bigint").alias("minutes_late"),
    )


def price_drops(listings: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each time a property's parsed price fell from one sighting to the next.

    Sightings are rows with an address, a parsed ``price`` and an ingestion time, ordered
    per address by time, then price. Rows are range-partitioned on (address, time, price),
    so a property sighted in a third of all rows still spans many tasks; each task compares
    neighbouring rows of its sorted range, and only the first and last row of every range
    (two per partition, a proven bound) are compared across range edges. Spark reuses the
    range shuffle for both; only the vectorised per-range step runs twice.
    """
    spark = listings.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    seen = F.col("ingested_at").try_cast("timestamp_ntz")
    priced = listings.select("address", seen.alias("seen"), "price").where(
        F.col("address").isNotNull() & F.col("seen").isNotNull() & F.col("price").isNotNull()
    )
    order = ["address", "seen", "price"]
    ranged = priced.repartitionByRange(n, *order).sortWithinPartitions(*order)
    cloudpickle.register_pickle_by_value(price_steps)  # workers need not have this package
    steps = ranged.withColumn("part", F.spark_partition_id()).mapInPandas(
        price_steps.partition_price_steps, price_steps.PRICE_STEP
    )
    columns = ["address", "previous_seen", "previous_price", "seen", "price"]
    inside = steps.where(F.col("kind") == "drop").select(*columns)
    edges = steps.where(F.col("kind") != "drop")
    edge_order = Window.orderBy("part", F.col("kind").asc())  # "first" sorts before "last"
    across = (
        edges.select(
            "kind", "address", "seen", "price",
            F.lag("kind").over(edge_order).alias("_kind"),
            F.lag("address").over(edge_order).alias("_address"),
            F.lag("seen").over(edge_order).alias("previous_seen"),
            F.lag("price").over(edge_order).alias("previous_price"),
        )
        .where(
            (F.col("kind") == "first") & (F.col("_kind") == "last")
            & (F.col("_address") == F.col("address")) & (F.col("price") < F.col("previous_price"))
        )
        .select(*columns)
    )
    return inside.unionByName(across).withColumn("price_drop", F.col("previous_price") - F.col("price"))


def area_price_trend(listings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per postal area and month of ingestion: priced listings, mean and approximate median
    price (rank error at most ``1 / accuracy`` of the group's rows). Rows without an area,
    a parsed price or a readable ingestion time are left out."""
    month = F.date_format(F.col("ingested_at").try_cast("timestamp_ntz"), "yyyy-MM")
    priced = listings.select("fsa", month.alias("month"), "price").where(
        F.col("fsa").isNotNull() & F.col("month").isNotNull() & F.col("price").isNotNull()
    )
    return priced.groupBy("fsa", "month").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("price").alias("average_price"),
        F.percentile_approx("price", 0.5, accuracy).alias("median_price"),
    )


def model_latency_report(calls: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per model: calls, failed calls, and for successful calls the approximate median and
    90th percentile of ``total_duration`` (nanoseconds) and the mean ``eval_count``."""
    ok = F.col("error").isNull()
    duration = F.when(ok, F.col("total_duration"))
    quantiles = F.percentile_approx(duration, [0.5, 0.9], accuracy)
    stats = calls.groupBy("model").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(~ok).alias("failed"),
        quantiles.alias("_q"),
        F.avg(F.when(ok, F.col("eval_count"))).alias("average_eval_count"),
    )
    return stats.select(
        "model", "calls", "failed",
        F.col("_q")[0].alias("median_duration"),
        F.col("_q")[1].alias("p90_duration"),
        "average_eval_count",
    )


def station_coverage(listings: DataFrame, stations: DataFrame, obs: DataFrame) -> DataFrame:
    """Per postal area that listings use: its listing rows, the stations linked to it, their
    first and last years, and the daily records those stations delivered (copies counted).

    Areas without a station show 0 stations and 0 records. Each side is aggregated to at
    most one row per area (6,760 possible values) before the joins.
    """
    areas = (
        listings.select(postal_fsa(F.col("address")).alias("fsa"))
        .where(F.col("fsa").isNotNull())
        .groupBy("fsa")
        .agg(F.count(F.lit(1)).alias("listings"))
    )
    linked = stations.where(F.col("fsa_link").isNotNull() & is_fsa(F.col("fsa_link")))
    per_area = linked.groupBy(F.col("fsa_link").alias("fsa")).agg(
        F.count(F.lit(1)).alias("stations"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    )
    delivered = (
        obs.groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("_records"))
        .join(linked.select("station_id", "fsa_link"), "station_id")
        .groupBy(F.col("fsa_link").alias("fsa"))
        .agg(F.sum("_records").alias("observations"))
    )
    return (
        areas.join(F.broadcast(per_area), "fsa", "left")
        .join(F.broadcast(delivered), "fsa", "left")
        .select(
            "fsa",
            "listings",
            F.coalesce("stations", F.lit(0)).cast("bigint").alias("stations"),
            "first_year",
            "last_year",
            F.coalesce("observations", F.lit(0)).cast("bigint").alias("observations"),
        )
    )


def climate_record_gaps(obs: DataFrame) -> DataFrame:
    """Per station and year: delivered days, the span from the first to the last delivered
    day, and the days missing inside that span. Copies of a day count once; records without
    a readable date are left out. Copies collapse inside each task before either shuffle."""
    day = F.substring(F.col("local_date"), 1, 10).try_cast("date")
    days = (
        obs.select("station_id", day.alias("day"))
        .where(F.col("day").isNotNull())
        .groupBy("station_id", "day")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    per_year = days.groupBy("station_id", F.year("day").alias("year")).agg(
        F.count(F.lit(1)).alias("days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    span = F.datediff("last_day", "first_day") + 1
    return per_year.select(
        "station_id", "year", "days", "first_day", "last_day",
        (span - F.col("days")).cast("bigint").alias("missing_days"),
    )
