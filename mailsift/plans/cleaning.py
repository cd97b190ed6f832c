"""Queries for the individual cleaning steps and the full cleaning pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mailsift.functions import markup, text
from mailsift.jobs.preprocess import clean_sources
from mailsift.operators import cleaning
from mailsift.sources.feeds import ANALYST
from mailsift.sources.schemas import ANALYST_FEED, CLEAN_MESSAGE, MAIL_FEED
from mailsift.sources.tables import load
from mailsift.sources.workspace import Workspace


def strip_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip HTML from the analyst feed's messages and flag those that contained markup."""
    messages = ANALYST.unify(load(spark, data_dir, ANALYST_FEED, spread=True))
    is_html = col("body_is_html") | markup.has_markup("body")
    stripped = markup.strip_html("body").alias("text")
    return ANALYST.once(
        messages.select("row_no", stripped, is_html.alias("body_is_html"))
    )


def decode_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode HTML entities in the analyst feed; senders use them to obfuscate words."""
    messages = load(spark, data_dir, ANALYST_FEED, spread=True)
    return ANALYST.once(
        messages.select("row_no", markup.decode_entities("body").alias("text"))
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase the mail bodies, mask URLs and email addresses, and normalize whitespace."""
    mail = load(spark, data_dir, MAIL_FEED, spread=True)
    return mail.select("row_no", text.normalize_text("body").alias("text"))


def mask_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask and count URLs, email addresses, handles and numbers in mail bodies, preserving case."""
    masked = cleaning.mask_placeholders(load(spark, data_dir, MAIL_FEED, spread=True))
    return masked.select("row_no", "text", "n_urls", "n_emails", "n_users", "n_numbers")


def clean_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write each source's cleaned interim table, dropping messages over the length limit."""
    return clean_sources(Workspace(spark, work_dir), data_dir).select(*CLEAN_MESSAGE)
