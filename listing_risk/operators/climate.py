"""Climate-side steps: flatten responses into daily observations, link stations, aggregate.

Observations are read straight out of the nested ``features`` arrays. Each wanted property is
taken as an array (``features.properties.X``) and the arrays are zipped back into rows, so the
Parquet scan reads only those leaves instead of every field of every station-day.

Area statistics are aggregated in two steps: first per station (or station and year), where the
partial aggregation runs before the shuffle and a station holding a third of all records costs
no more than any other, then per area after joining the small per-station result to the
station table.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listing_risk.functions.region import is_fsa

# Output column -> path inside one element of ``features``.
OBSERVATION_FIELDS = {
    "feature_id": "id",
    "station_id": "properties.STN_ID",
    "local_date": "properties.LOCAL_DATE",
    "year": "properties.LOCAL_YEAR",
    "month": "properties.LOCAL_MONTH",
    "day": "properties.LOCAL_DAY",
    "max_temp": "properties.MAX_TEMPERATURE",
    "min_temp": "properties.MIN_TEMPERATURE",
    "precip": "properties.TOTAL_PRECIPITATION",
}

MEASURES = ("max_temp", "min_temp", "precip")

SEASONS = ("winter", "spring", "summer", "autumn")


def flatten_features(
    docs: DataFrame,
    fields: Mapping[str, str] | Iterable[str] = ("feature_id", "station_id", "local_date"),
    keep: tuple[str, ...] = ("file_name",),
) -> DataFrame:
    """One row per element of ``features``; null or empty arrays give no rows.

    ``fields`` names columns of :data:`OBSERVATION_FIELDS` or maps new names to paths inside
    a feature. Values are unchanged; copies of a document contribute their own rows.
    """
    if not isinstance(fields, Mapping):
        fields = {name: OBSERVATION_FIELDS[name] for name in fields}
    arrays = [F.col(f"features.{path}").alias(name) for name, path in fields.items()]
    return docs.select(*keep, F.inline(F.arrays_zip(*arrays)))


def project_observations(
    docs: DataFrame,
    fields: Iterable[str] = ("station_id", "year", "max_temp", "min_temp", "precip"),
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Daily observations with the measures as 32-bit floats (nearest float); nulls stay null."""
    flat = flatten_features(docs, list(fields), keep=keep)
    return flat.select(
        *keep,
        *[F.col(c).cast("float").alias(c) if c in MEASURES else F.col(c) for c in fields],
    )


def fill_missing(
    obs: DataFrame, value: float = 0, subset: Iterable[str] = ("year", *MEASURES)
) -> DataFrame:
    """Replace null and NaN with ``value`` in the given numeric columns, so that a missing
    temperature counts as 0 degrees in the means."""
    present = [c for c in subset if c in obs.columns]
    return obs.fillna(value, subset=present)


def station_areas(stations: DataFrame) -> DataFrame:
    """``(station_id, fsa_link)`` for stations that serve a postal area."""
    return stations.select("station_id", "fsa_link").where(
        F.col("station_id").isNotNull() & F.col("fsa_link").isNotNull()
    )


def select_stations(obs: DataFrame, station_ids: DataFrame | Iterable[int]) -> DataFrame:
    """Keep the observations of the chosen stations, given as ids or a ``station_id`` table."""
    if isinstance(station_ids, DataFrame):
        chosen = station_ids.select("station_id").where(F.col("station_id").isNotNull())
        return obs.join(chosen, "station_id", "left_semi")
    return obs.where(F.col("station_id").isin(list(station_ids)))


def link_stations(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Give each observation the postal area its station serves, as ``fsa_link``.

    Observations of unknown stations, or of stations without an area, are dropped. Several
    stations may share an area. The station table is small: Spark broadcasts it when its
    estimated size is under the broadcast threshold, and otherwise sort-merge joins, where
    adaptive execution splits the partition of a station holding a large share of records.
    """
    return obs.join(station_areas(stations), "station_id", "inner")


def limit_observations(
    obs: DataFrame,
    order_by: Iterable[str] = ("local_date", "file_name"),
    n: int = 1000,
    by: str = "station_id",
    spread: int = 64,
) -> DataFrame:
    """At most ``n`` observations per station, the first ones in ``order_by`` (nulls last).

    Runs as two top-``n`` passes, first per station and hash bucket, then per station, so a
    station holding most of the records never sorts them all in one task. Spark applies the
    limit inside each task before every shuffle, so at most ``n`` rows per group and task move.
    """
    order = [F.col(c).asc_nulls_last() for c in order_by]
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in order_by]), F.lit(spread))
    first = (
        obs.withColumn("_bucket", bucket)
        .withColumn("_rank", F.row_number().over(Window.partitionBy(by, "_bucket").orderBy(*order)))
        .where(F.col("_rank") <= n)
        .drop("_rank", "_bucket")
    )
    return (
        first.withColumn("_rank", F.row_number().over(Window.partitionBy(by).orderBy(*order)))
        .where(F.col("_rank") <= n)
        .drop("_rank")
    )


def _station_partials(obs: DataFrame, by: tuple[str, ...]) -> DataFrame:
    return obs.groupBy("station_id", *by).agg(
        F.sum("max_temp").alias("_max_temp_sum"),
        F.count("max_temp").alias("_observations"),
        F.sum("precip").alias("_precip_sum"),
    )


def climate_stats(
    obs: DataFrame,
    stations: DataFrame,
    by: tuple[str, ...] = (),
    precip_name: str = "total_annual_precip",
) -> DataFrame:
    """Per postal area (and ``by``): mean of ``max_temp`` and sum of ``precip``.

    ``obs`` holds ``station_id``, ``max_temp`` and ``precip`` (already filled, so missing values
    count as zeros). All stations of an area and all years are pooled; repeated days count
    each time. Areas without observations give no row.
    """
    partials = _station_partials(obs, by)
    linked = partials.join(station_areas(stations), "station_id", "inner")
    return linked.groupBy("fsa_link", *by).agg(
        F.try_divide(F.sum("_max_temp_sum"), F.sum("_observations")).alias("avg_max_temp"),
        F.sum("_precip_sum").alias(precip_name),
    )


def pooled_climate_stats(obs: DataFrame) -> DataFrame:
    """One row over every observation: ``avg_max_temp``, ``total_annual_precip`` and
    ``observations``, the statistics of a single pooled region."""
    return obs.agg(
        F.avg("max_temp").alias("avg_max_temp"),
        F.sum("precip").alias("total_annual_precip"),
        F.count(F.lit(1)).alias("observations"),
    )


def join_climate(listings: DataFrame, stats: DataFrame) -> DataFrame:
    """Attach the statistics of postal areas to listings, by the listing's ``fsa``.

    Listings without a matching area are lost; each gets at most one match because ``stats``
    has one row per area. Only FSA-shaped areas can match a postal key, and there are at most
    6,760 of them, so the statistics side has a proven size bound and is broadcast: the
    listings are never shuffled, however skewed their areas are.
    """
    bounded = stats.where(is_fsa(F.col("fsa_link")))
    joined = listings.join(F.broadcast(bounded), listings["fsa"] == bounded["fsa_link"], "inner")
    return joined.drop("fsa_link")


def attach_pooled_climate(listings: DataFrame, obs: DataFrame) -> DataFrame:
    """Give every listing the statistics of all observations pooled into one region.

    The one-row statistics are attached as a scalar subquery that Spark computes once and
    inlines, so the listings are neither shuffled nor joined. No observations, no rows.
    """
    pooled = pooled_climate_stats(obs)
    stats = pooled.select(F.struct(*pooled.columns).alias("s")).scalar()
    return listings.where(stats["observations"] > 0).select(
        *listings.columns,
        stats["avg_max_temp"].alias("avg_max_temp"),
        stats["total_annual_precip"].alias("total_annual_precip"),
    )


def save_order(file_name: Column) -> Column:
    """A number that is greater for a response saved later, by the minute in its file name.

    Of copies of one file, the original has the greatest; a name without a minute gives 0.
    """
    name = r"_([0-9]{8})_([0-9]{4})(?: \(([0-9]{1,6})\))?\.json\z"
    day, minute, copy = (F.regexp_extract(file_name, name, group) for group in (1, 2, 3))
    saved = F.concat(day, minute).try_cast("bigint") * 1_000_000 - F.coalesce(copy.try_cast("bigint"), F.lit(0))
    return F.coalesce(saved, F.lit(0))


def distinct_days(obs: DataFrame, saved: Column | None = None) -> DataFrame:
    """One observation per station and day: the values of the latest saved response.

    Responses overlap, so the same station-day arrives in several files; the bag of
    observations counts each copy. Here each ``(station_id, local_date)`` keeps the record
    from the response saved last, by the minute in its file name; of copies of that file, the
    original counts. Copies collapse inside each task before the shuffle. Records without a date
    are all kept, as nothing tells their copies apart.

    ``saved`` is the :func:`save_order` of a record's response, by default worked out from
    ``file_name`` for each record. It is cheaper to do so before responses are flattened.
    """
    dated = obs.where(F.col("local_date").isNotNull())
    undated = obs.where(F.col("local_date").isNull())
    # One number, as Spark only aggregates by hashing when a group's state has a fixed size.
    saved = save_order(F.col("file_name")) if saved is None else saved
    values = [c for c in obs.columns if c not in ("station_id", "local_date")]
    latest = dated.groupBy("station_id", "local_date").agg(
        *(F.max_by(value, saved).alias(value) for value in values)
    )
    return latest.select(*obs.columns).unionByName(undated)


def season_of_month(month: Column) -> Column:
    """Meteorological season of a month number: winter (Dec–Feb), spring, summer, autumn."""
    return (
        F.when(month.isin(12, 1, 2), F.lit("winter"))
        .when(month.isin(3, 4, 5), F.lit("spring"))
        .when(month.isin(6, 7, 8), F.lit("summer"))
        .when(month.isin(9, 10, 11), F.lit("autumn"))
    )


def seasonal_climate_stats(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Per postal area and season: mean daily high and total precipitation over all years.

    ``obs`` holds ``station_id``, ``month``, ``max_temp`` and ``precip`` (filled as for
    :func:`climate_stats`); records without a valid month are left out.
    """
    seasonal = obs.withColumn("season", season_of_month(F.col("month"))).where(F.col("season").isNotNull())
    return climate_stats(seasonal.drop("month"), stations, by=("season",), precip_name="total_precip")


def season_extremes(seasonal: DataFrame) -> DataFrame:
    """The wettest and the coldest season of each postal area, from :func:`seasonal_climate_stats`.

    Of equal seasons the first in the order of :data:`SEASONS` counts.
    """
    place = F.array_position(F.array(*map(F.lit, SEASONS)), F.col("season")).alias("place")
    wettest = F.min(F.struct((-F.col("total_precip")).alias("by"), place, "season", "total_precip"))
    coldest = F.min(F.struct(F.col("avg_max_temp").alias("by"), place, "season", "avg_max_temp"))
    return seasonal.groupBy("fsa_link").agg(wettest.alias("wettest"), coldest.alias("coldest")).select(
        "fsa_link",
        F.col("wettest.season").alias("wettest_season"),
        F.col("wettest.total_precip").alias("wettest_precip"),
        F.col("coldest.season").alias("coldest_season"),
        F.col("coldest.avg_max_temp").alias("coldest_max_temp"),
    )


def climate_exposure(gold: DataFrame, extremes: DataFrame) -> DataFrame:
    """Each gold listing's flags next to the extreme seasons of its postal area; null without climate."""
    joined = gold.join(extremes, gold["fsa"] == extremes["fsa_link"], "left")
    seasons = [c for c in extremes.columns if c != "fsa_link"]
    return joined.select("address", "price", "climate_red_flags", "avg_max_temp", *seasons)


def warming_trend(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """How many degrees per decade the daily highs of each postal area rise.

    ``obs`` holds ``station_id, year, month, day, max_temp``; records that lack any of these are left
    out. The slope is that of a least-squares line common to the area, in which each calendar day is
    compared only with itself in other years at the same station. It is null if no day recurs.
    """
    year = (F.col("year") - 2000).cast("bigint")
    known = obs.dropna().select("station_id", "month", "day", year.alias("x"), F.col("max_temp").cast("double").alias("y"))
    days = known.groupBy("station_id", "month", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("x").alias("x"),
        F.sum("y").alias("y"),
        F.sum(F.col("x") * F.col("x")).alias("xx"),
        F.sum(F.col("x") * F.col("y")).alias("xy"),
    )
    per_station = days.groupBy("station_id").agg(
        F.sum("n").alias("n"),
        F.sum((F.col("n") * F.col("xx") - F.col("x") * F.col("x")) / F.col("n")).alias("xx"),
        F.sum(F.col("xy") - F.col("x") * F.col("y") / F.col("n")).alias("xy"),
    )
    return per_station.join(station_areas(stations), "station_id").groupBy("fsa_link").agg(
        F.sum("n").alias("observations"), F.try_divide(10 * F.sum("xy"), F.sum("xx")).alias("degrees_per_decade")
    )
