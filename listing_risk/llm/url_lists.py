"""URL filtering by dated lists, each capture judged by the list of its day.

List entries are dated changes: from some time on, a domain is on a list or is off it again.
Each change holds until the next one for the same domain and list, which makes it an interval.
An as-of join then gives every capture the entries that were active when it was fetched, for its
host and for every domain above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """The lower-case host of a URL without user, port or final dot; empty if there is none."""
    host = F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)", 1)
    return F.rtrim(F.lower(host), F.lit("."))


def domains_of(host: Column) -> Column:
    """The host and every domain above it: ``a.b.org`` is also in ``b.org`` and ``org``."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda first: F.array_join(F.slice(labels, first, F.size(labels)), "."))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``domain, list, since, until`` for every stretch of time in which a domain is on a list.

    ``entries`` has ``domain, list, changed_at, listed``. Of changes at the same moment, the one
    that lists the domain wins. Rows with a null in any of these columns say nothing and are left out.
    """
    known = entries.select(F.lower("domain").alias("domain"), "list", "changed_at", "listed").dropna()
    changes = known.groupBy("domain", "list", "changed_at").agg(F.max("listed").alias("listed"))
    following = F.lead("changed_at").over(Window.partitionBy("domain", "list").orderBy("changed_at"))
    return changes.withColumn("until", following).where("listed").select("domain", "list", F.col("changed_at").alias("since"), "until")


def filter_urls(
    captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url", time_col: str = "fetched_at"
) -> DataFrame:
    """One row per capture: ``id_col, url, host, fetched_at, blocked, matches``.

    ``matches`` holds the ``(domain, list)`` pairs that were active at the fetch time, in order. A
    capture without a time, or whose URL is null or has no host, matches nothing. Repeated captures
    each keep their row. An empty list blocks nothing.
    """
    rows = captures.select(F.col(id_col), F.col(url_col).alias("url"), F.coalesce(url_host(F.col(url_col)), F.lit("")).alias("host"), F.col(time_col).alias("fetched_at"))
    # Each host is looked up once, however many captures it has.
    hosts = rows.select("host").distinct().select("host", F.explode(domains_of(F.col("host"))).alias("domain"))
    history = hosts.join(validity_intervals(entries), "domain").groupBy("host").agg(F.collect_list(F.struct("domain", "list", "since", "until")).alias("history"))
    at = F.col("fetched_at")
    active = F.filter("history", lambda entry: (entry["since"] <= at) & (entry["until"].isNull() | (at < entry["until"])))
    named = F.array_sort(F.transform(active, lambda entry: F.struct(entry["domain"].alias("domain"), entry["list"].alias("list"))))
    judged = rows.join(history, "host", "left").withColumn("matches", F.coalesce(named, F.array().cast("array<struct<domain:string,list:string>>")))
    return judged.select(id_col, "url", "host", "fetched_at", (F.size("matches") > 0).alias("blocked"), "matches")
