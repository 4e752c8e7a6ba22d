"""Secrets in texts, told apart by who else has them, in DataFrame operations only.

Patterns find credentials by their form: assignments to words such as ``password``, access keys,
long hexadecimal strings and other long tokens of letters and digits. Form alone can't tell a live
credential from the example in everyone's copy of a manual. So the hashes of all candidate values
are counted over the whole corpus by distinct repositories and owners. A value that only one or
two owners have looks live; one that many have is a copied example.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listing_risk.llm.storage import kept

#: An assignment; its value is the second group.
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

#: Kinds of spans in the order in which they are listed, with their patterns. A run that is too
#: short is no match, which for these patterns is the same as dropping it afterwards, except for
#: assignments: those are dropped later if the value is under 8 characters.
PATTERNS = {
    "assign": ASSIGNMENT,
    "access": "AKIA[A-Z0-9]{12,}",
    "hex": "[0-9a-f]{32,}",
    "bare": "[A-Za-z0-9_-]{24,}",
}
BASE_KINDS = ["assign", "access", "hex"]


def matches(text: Column, kind: str) -> Column:
    """All matches of a kind from left to right: the length of the text before each, and the match."""
    pattern = F.lit(PATTERNS[kind])
    between = F.split(text, PATTERNS[kind], -1)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    both = F.zip_with(between, found, lambda gap, match: F.struct(F.lit(kind).alias("kind"), F.length(gap).alias("gap"), match.alias("match")))
    found_any = F.filter(both, lambda x: x["match"].isNotNull())
    # most texts have none, and then one look is enough
    return F.coalesce(F.when(F.regexp(text, pattern), found_any), F.array().cast("array<struct<kind:string,gap:int,match:string>>"))


def candidate_spans(docs: DataFrame, id_col: str, text_col: str, repository: Column, owner: Column) -> DataFrame:
    """One row for each span, with the hash of its value; a document without any has one row of nulls.

    Positions count code points; the end is exclusive.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = F.concat(*(matches(F.col("text"), kind) for kind in PATTERNS))
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), repository.alias("repository"), owner.alias("owner"), text.alias("text")
    ).select("row", "doc_id", "repository", "owner", F.posexplode_outer(found).alias("place", "found"))
    before = Window.partitionBy("row", "found.kind").orderBy("place")
    gaps = F.sum("found.gap").over(before.rowsBetween(Window.unboundedPreceding, 0))
    earlier = F.coalesce(F.sum(F.length("found.match")).over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    match = F.col("found.match")
    value = F.when(F.col("found.kind") == "assign", F.regexp_extract(match, ASSIGNMENT, 2)).otherwise(match)
    mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    wanted = F.when(F.col("found.kind") == "assign", F.length(value) >= 8).when(F.col("found.kind") == "bare", mixed).otherwise(True)
    spans = rows.withColumns({"start": gaps + earlier, "wanted": wanted & match.isNotNull()})
    of_span = {
        "kind": F.col("found.kind"),
        "start": F.col("start"),
        "end": F.col("start") + F.length(match),
        "value": F.sha2(value, 256),
    }
    return spans.select("row", "doc_id", "repository", "owner", *(F.when(F.col("wanted"), x).alias(name) for name, x in of_span.items()))


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    repository_col: str | None = None,
    owner_col: str | None = "source",
    max_owners: int = 2,
) -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, an array of ``(start, place, end, kind, owners, repositories, live)``.

    Spans are in order of their start, then of their kind. All assignments, access keys and
    hexadecimal strings are listed; other long tokens (``bare``) only if they look live, that is,
    if at most ``max_owners`` owners have the value. ``repository_col`` defaults to the document
    itself; without an owner, a row counts as an owner of its own.

    A null text counts as empty. Repeated rows each have their own row, and so do those without an
    id. An empty table gives an empty result.
    """
    row_name = F.coalesce(F.col(id_col).cast("string"), F.lit("?"))
    repository = F.coalesce(F.col(repository_col).cast("string"), row_name) if repository_col else row_name
    owner = F.coalesce(F.col(owner_col).cast("string"), row_name) if owner_col else row_name
    spans = kept(candidate_spans(docs, id_col, text_col, repository, owner))
    holders = spans.where("value IS NOT NULL").select("value", "repository", "owner").distinct()
    counts = holders.groupBy("value").agg(F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"))
    live = F.col("owners") <= max_owners
    place = F.array_position(F.lit(list(PATTERNS)), F.col("kind"))
    span = F.struct("start", place.alias("place"), "end", "kind", "owners", "repositories", live.alias("live"))
    listed = F.col("kind").isNotNull() & (F.col("kind").isin(BASE_KINDS) | live)
    # rows without a value, which most documents have, stay out of the join: they would all meet in one task
    counted = spans.join(counts, "value").unionByName(spans.where("value IS NULL"), allowMissingColumns=True)
    return (
        counted.groupBy("row")
        .agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(F.when(listed, span))).alias("spans"))
        .drop("row")
    )


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
