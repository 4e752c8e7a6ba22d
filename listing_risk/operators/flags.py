"""Risk flags on listings: gating, the built-in lexicon, prompts, model calls and replies."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listing_risk.functions.flags import DEFAULT_LEXICON, MIN_DESCRIPTION_CHARS, LexiconEntry
from listing_risk.functions.flags import gate_flag, is_gated, tag_flags
from listing_risk.functions.prompts import DEFAULT_INSTRUCTION, DEFAULT_PREFIX, prompt_messages
from listing_risk.functions.replies import REPLY_PREFIXES, STOP_SEQUENCES
from listing_risk.functions.replies import clean_reply, reply_to_flags, truncate_at_stop

FLAG_COLUMN = "climate_red_flags"


def gate_descriptions(
    df: DataFrame, column: str = "description_text", min_chars: int = MIN_DESCRIPTION_CHARS
) -> DataFrame:
    """Add the flag column: ``N/A`` for null or short descriptions, null for the rest."""
    return df.withColumn(FLAG_COLUMN, gate_flag(F.col(column), min_chars))


def tag_red_flags(
    df: DataFrame,
    column: str = "description_text",
    lexicon: Sequence[LexiconEntry] = DEFAULT_LEXICON,
    min_chars: int = MIN_DESCRIPTION_CHARS,
) -> DataFrame:
    """Add lexicon risk flags without a model.

    ``N/A`` for gated descriptions, else the labels found in lexicon order joined by
    ``', '``, else ``Clean``. Terms must start a word; negations ("no mold") still count, so
    this is a cheap screen, not a substitute for reading the text.
    """
    return df.withColumn(FLAG_COLUMN, tag_flags(F.col(column), lexicon, min_chars))


def build_prompts(
    df: DataFrame,
    column: str = "description_text",
    instruction: str = DEFAULT_INSTRUCTION,
    prefix: str = DEFAULT_PREFIX,
    min_chars: int = MIN_DESCRIPTION_CHARS,
) -> DataFrame:
    """Add ``messages``, the two-message model request, for every eligible description.

    Gated descriptions give no row.
    """
    eligible = df.where(~is_gated(F.col(column), min_chars))
    return eligible.withColumn("messages", prompt_messages(F.col(column), instruction, prefix))


def clean_replies(
    calls: DataFrame,
    stops: Sequence[str] = STOP_SEQUENCES,
    prefixes: Sequence[str] = REPLY_PREFIXES,
) -> DataFrame:
    """Logged model calls to flag values: ``Error: <message>`` for failures, else the reply
    cut at the first stop sequence and cleaned."""
    return calls.select(
        "call_id",
        "model",
        reply_to_flags(F.col("message.content"), F.col("error"), stops, prefixes).alias(FLAG_COLUMN),
    )


def reply_cleanup_steps(calls: DataFrame, prefixes: Sequence[str] = REPLY_PREFIXES) -> DataFrame:
    """``call_id, reply, cleaned`` for calls with a reply: the cleanup without truncation."""
    return calls.where(F.col("message").isNotNull()).select(
        "call_id",
        F.col("message.content").alias("reply"),
        clean_reply(F.col("message.content"), prefixes).alias("cleaned"),
    )


def reply_truncation(calls: DataFrame, stops: Sequence[str] = STOP_SEQUENCES) -> DataFrame:
    """``call_id, reply, truncated`` for calls with a reply: cut before the first stop."""
    return calls.where(F.col("message").isNotNull()).select(
        "call_id",
        F.col("message.content").alias("reply"),
        truncate_at_stop(F.col("message.content"), stops).alias("truncated"),
    )


def call_description(messages: Column, prefix: str = "Listing description: ") -> Column:
    """The listing text of a logged request: the last user message, without its prefix."""
    users = F.filter(messages, lambda m: m["role"] == "user")
    last = F.try_element_at(users, F.lit(-1))["content"]
    return F.when(last.startswith(prefix), F.substring(last, len(prefix) + 1, 1 << 30)).otherwise(last)


def settle_calls(
    calls: DataFrame,
    min_chars: int = MIN_DESCRIPTION_CHARS,
    stops: Sequence[str] = STOP_SEQUENCES,
    prefixes: Sequence[str] = REPLY_PREFIXES,
) -> DataFrame:
    """One flag value per description that a model was ever asked about, so none has to be asked again.

    The latest successful call decides, or the latest of all if none succeeded; of calls made at
    the same time, the one with the greatest id. Calls without a description are left out.
    ``attempts`` counts a description's calls and ``failed`` those with an error.
    """
    asked = calls.select(
        call_description(F.col("messages")).alias("description_text"),
        F.struct(F.isnull("error").alias("succeeded"), "created_at", "call_id").alias("_order"),
        F.col("message.content").alias("_reply"),
        "error",
    ).where(F.col("description_text").isNotNull())
    settled = asked.groupBy("description_text").agg(
        F.max_by(F.struct("_order.call_id", "_reply", "error"), "_order").alias("_last"),
        F.count("*").alias("attempts"),
        F.count("error").alias("failed"),
    )
    flags = F.coalesce(
        gate_flag(F.col("description_text"), min_chars), reply_to_flags(F.col("_last._reply"), F.col("_last.error"), stops, prefixes)
    )
    return settled.select("description_text", flags.alias(FLAG_COLUMN), "_last.call_id", "attempts", "failed")


# -- model-backed flags ---------------------------------------------------------------------

Backend = Callable[[list, dict], str]

_REPLY = T.StructType([T.StructField("reply", T.StringType()), T.StructField("error", T.StringType())])


def _model_udf(backend_factory: Callable[[], Backend], options: dict):
    def call(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        backend = backend_factory()  # one backend per task
        for messages in batches:
            replies, errors = [], []
            for request in messages:
                if request is None:
                    replies.append(None)
                    errors.append(None)
                    continue
                try:
                    turns = [{"role": m["role"], "content": m["content"]} for m in request]
                    replies.append(backend(turns, dict(options)))
                    errors.append(None)
                except Exception as err:  # a failing row becomes data, the job goes on
                    replies.append(None)
                    errors.append(str(err))
            yield pd.DataFrame({"reply": replies, "error": errors})

    return F.pandas_udf(call, _REPLY).asNondeterministic()


def extract_red_flags(
    df: DataFrame,
    backend_factory: Callable[[], Backend],
    column: str = "description_text",
    instruction: str = DEFAULT_INSTRUCTION,
    prefix: str = DEFAULT_PREFIX,
    min_chars: int = MIN_DESCRIPTION_CHARS,
    stops: Sequence[str] = STOP_SEQUENCES,
    prefixes: Sequence[str] = REPLY_PREFIXES,
    temperature: float = 0.0,
    max_parallel_calls: int | None = None,
) -> DataFrame:
    """Add model risk flags: one call per eligible row, ``N/A`` for gated rows.

    ``backend_factory`` runs once per task on the executors and returns a function
    ``(messages, options) -> reply text``. A call that raises becomes ``Error: <message>``
    for its row only. Replies are cut at ``stops`` and cleaned. Gated rows reach the UDF as
    nulls and are skipped there, since Spark evaluates a UDF on every row even under
    ``when``. The UDF is nondeterministic, so Spark calls it once per row; store the result
    before querying it again, as task retries repeat calls. ``max_parallel_calls`` spreads
    the rows over that many tasks, so at most that many calls run at once against a model
    server of limited capacity.
    """
    if max_parallel_calls:
        df = df.repartition(max_parallel_calls)
    options = {"temperature": temperature, "stop": list(stops)}
    request = F.when(~is_gated(F.col(column), min_chars), prompt_messages(F.col(column), instruction, prefix))
    answered = df.withColumn("_answer", _model_udf(backend_factory, options)(request))
    flags = F.coalesce(
        gate_flag(F.col(column), min_chars),
        reply_to_flags(F.col("_answer.reply"), F.col("_answer.error"), stops, prefixes),
    )
    return answered.withColumn(FLAG_COLUMN, flags).drop("_answer")
