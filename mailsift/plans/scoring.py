"""Scoring messages with saved models, plug-in models and chat models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from mailsift.functions.common import null_to_empty
from mailsift.functions.prompts import (
    MAX_MESSAGE_LENGTH,
    build_chat_turns,
    truncate_message,
)
from mailsift.jobs import classify
from mailsift.models.chat import ChatSettings
from mailsift.models.saved import SavedModels
from mailsift.models.stand_ins import KeywordCaller, make_extreme_weight_loader
from mailsift.operators import metrics, replies
from mailsift.sources.schemas import (
    CHAT_CALLS,
    CORPUS,
    CORPUS_KEY,
    MODEL_OUTPUTS,
    SAVED_TERMS,
)
from mailsift.sources.tables import load
from mailsift.sources.workspace import Workspace


def linear_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every message with all saved linear models in a single scan."""
    corpus_df = load(spark, data_dir, CORPUS, spread=True)
    scored_df = SavedModels.load(spark, data_dir).score(corpus_df, CORPUS_KEY)
    return scored_df.select("model", "msg_no", "margin", "score", "pred")


def score_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert probabilities, margins and logits to a phishing score and a predicted label."""
    scored_df = metrics.score_outputs(load(spark, data_dir, MODEL_OUTPUTS))
    return scored_df.select("output_no", "score", "pred")


def score_with_plugin_model(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run plug-in batch scoring with a stub model built from the saved 'nb' weights."""
    weights_df = load(spark, data_dir, SAVED_TERMS).filter(col("model") == "nb")
    corpus_df = load(spark, data_dir, CORPUS, spread=True)
    workspace = Workspace(spark, work_dir)
    return classify.score_with_plugin(
        workspace, corpus_df, CORPUS_KEY, make_extreme_weight_loader(weights_df)
    )


def build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a few-shot chat prompt for each message, ready for batch submission."""
    prompts_df = load(spark, data_dir, CORPUS).select(
        "msg_no",
        truncate_message("body_clean").alias("message"),
        (length(null_to_empty("body_clean")) > MAX_MESSAGE_LENGTH).alias("was_cut"),
    )
    return prompts_df.withColumn("turns", build_chat_turns(col("message")))


def classify_with_caller(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run chat model classification, including retries, against a keyword-based stub."""
    workspace = Workspace(spark, work_dir)
    corpus_df = load(spark, data_dir, CORPUS)
    settings = ChatSettings(pause_seconds=0)
    return classify.classify_with_caller(
        workspace, corpus_df, CORPUS_KEY, KeywordCaller(), settings
    )


def parse_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the chat model call log into one predicted label per message."""
    return replies.get_first_replies(load(spark, data_dir, CHAT_CALLS))


def chat_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed chat model calls by reason, including messages unanswered after retries."""
    return replies.failure_report(load(spark, data_dir, CHAT_CALLS))
