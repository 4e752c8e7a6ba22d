"""Jobs over logged language-model calls: reply cleanup, errors and lexicon agreement."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from listing_risk.jobs.sqlparts import EDGE_WS, clean_sql, reply_flags_sql, tag_sql
from listing_risk.operators import flags as ops
from listing_risk.operators import learned_risk, quality
from listing_risk.session import new_work_dir
from listing_risk.sources.tables import read_table


def _calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_calls")


def truncate_at_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reply cut before its first stop sequence."""
    return ops.reply_truncation(_calls(spark, tables_dir))


TRUNCATE_AT_STOP_SQL = r"""
SELECT call_id, message.content AS reply,
       regexp_replace(message.content, '(?s)(?:\n|Based on|Here is).*', '') AS truncated
FROM model_calls WHERE message IS NOT NULL
"""


def clean_reply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reply trimmed, cut to its first line and stripped of label prefixes."""
    return ops.reply_cleanup_steps(_calls(spark, tables_dir))


CLEAN_REPLY_SQL = f"""
SELECT call_id, message.content AS reply, {clean_sql('message.content')} AS cleaned
FROM model_calls WHERE message IS NOT NULL
"""


def clean_model_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag values of logged calls: cleaned replies, or ``Error:`` messages."""
    return ops.clean_replies(_calls(spark, tables_dir))


CLEAN_MODEL_REPLIES_SQL = f"""
SELECT call_id, model, {reply_flags_sql('message.content', 'error')} AS climate_red_flags
FROM model_calls
"""


def flags_from_model_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final flag value of each description in the model log, from its latest successful call."""
    return ops.settle_calls(_calls(spark, tables_dir))


FLAGS_FROM_MODEL_LOG_SQL = f"""
WITH asked AS (
    SELECT *, list_filter(messages, lambda m: m.role = 'user')[-1].content AS last_user FROM model_calls
), described AS (
    SELECT *, CASE WHEN starts_with(last_user, 'Listing description: ') THEN substr(last_user, 22) ELSE last_user END AS description_text
    FROM asked WHERE last_user IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY description_text ORDER BY error IS NOT NULL, created_at DESC, call_id DESC) AS place,
           count(*) OVER (PARTITION BY description_text) AS attempts,
           count(error) OVER (PARTITION BY description_text) AS failed
    FROM described
)
SELECT description_text,
       CASE WHEN length(description_text) < 20 THEN 'N/A' ELSE {reply_flags_sql('message.content', 'error')} END AS climate_red_flags,
       call_id, attempts, failed
FROM ranked WHERE place = 1
"""


def model_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed calls per model and error message."""
    return quality.model_error_summary(_calls(spark, tables_dir))


MODEL_ERROR_SUMMARY_SQL = """
SELECT model, error, count(*) AS calls FROM model_calls WHERE error IS NOT NULL GROUP BY model, error
"""


def lexicon_model_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon flags against the model's cleaned flags for each successful call."""
    return quality.lexicon_model_agreement(_calls(spark, tables_dir))


def _label_set_sql(expr: str) -> str:
    pieces = f"list_transform(string_split({expr}, ','), lambda p: lower(regexp_replace(p, '{EDGE_WS}', '', 'g')))"
    return f"list_sort(list_distinct(list_filter({pieces}, lambda p: p <> '')))"


LEXICON_MODEL_AGREEMENT_SQL = f"""
WITH ok AS (
    SELECT call_id, message, error, list_filter(messages, lambda m: m.role = 'user')[-1].content AS last_user
    FROM model_calls WHERE error IS NULL
), described AS (
    SELECT call_id,
           CASE WHEN starts_with(last_user, 'Listing description: ') THEN substr(last_user, 22) ELSE last_user END
               AS description,
           {reply_flags_sql('message.content', 'error')} AS model_flags
    FROM ok
), flagged AS (
    SELECT call_id, {tag_sql('description')} AS lexicon_flags, model_flags FROM described
)
SELECT call_id, lexicon_flags, model_flags,
       coalesce({_label_set_sql('lexicon_flags')} = {_label_set_sql('model_flags')}, false) AS agree
FROM flagged
"""


def model_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model: calls, failures, approximate median and 90th percentile duration."""
    return quality.model_latency_report(_calls(spark, tables_dir))


def learned_risk_scores(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """A risk score for every listing description, learned from the logged model calls.

    The learned model is stored at ``model_path``, by default in a new folder, to score later listings.
    """
    path = model_path or f"{new_work_dir(spark, 'learned_risk_scores')}/model"
    learned_risk.fit_risk_model(read_table(spark, tables_dir, "model_calls")).write().overwrite().save(path)
    return learned_risk.score_risk(read_table(spark, tables_dir, "listing_snapshots"), PipelineModel.load(path))
