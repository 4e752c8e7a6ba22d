"""Risk scores learned from the replies of a language model, for listings it was never asked about."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_risk.functions.flags import MIN_DESCRIPTION_CHARS, is_high_risk
from listing_risk.functions.replies import reply_to_flags
from listing_risk.operators.flags import call_description

WORD_BUCKETS = 1 << 16


def answered_descriptions(calls: DataFrame) -> DataFrame:
    """``description_text, risky`` of every successful model call with a description and a reply that isn't empty."""
    replies = calls.where(F.col("error").isNull()).select(
        call_description(F.col("messages")).alias("description_text"),
        reply_to_flags(F.col("message.content"), F.col("error")).alias("reply"),
    )
    return replies.where("description_text IS NOT NULL AND reply <> ''").select("description_text", is_high_risk(F.col("reply")).cast("double").alias("risky"))


def fit_risk_model(calls: DataFrame) -> PipelineModel:
    """A logistic regression on the words of the descriptions that a model has judged.

    Two texts without words, one risky and one not, are added. So the model can be fitted without
    any calls; all texts then get the score 0.5.
    """
    words = RegexTokenizer(inputCol="description_text", outputCol="_words", pattern=r"[^\p{L}\p{N}]+")
    counts = HashingTF(inputCol="_words", outputCol="_features", numFeatures=WORD_BUCKETS, binary=True)
    judge = LogisticRegression(featuresCol="_features", labelCol="risky", probabilityCol="_probability", regParam=0.01)
    judged = answered_descriptions(calls)
    wordless = calls.sparkSession.createDataFrame([("", 0.0), ("", 1.0)], judged.schema)
    return Pipeline(stages=[words, counts, judge]).fit(judged.union(wordless))


def score_risk(listings: DataFrame, model: PipelineModel, min_chars: int = MIN_DESCRIPTION_CHARS) -> DataFrame:
    """``description_text, risk_score`` for each different description that is long enough to judge."""
    texts = listings.select("description_text").where(F.length("description_text") >= min_chars).distinct()
    return model.transform(texts).select("description_text", vector_to_array("_probability")[1].alias("risk_score"))
