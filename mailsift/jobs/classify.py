"""Classify messages with an external model."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from time import monotonic

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from mailsift.functions.common import digest
from mailsift.functions.prompts import truncate_message
from mailsift.models.chat import ChatCaller, ChatSettings, call_chat_model
from mailsift.models.plugin import BatchModel, score_with_model
from mailsift.runtime import materialize, get_parallelism
from mailsift.sources.workspace import Workspace

PORTION_SIZE = 20_000
_CHECKPOINT_INTERVAL_SECONDS = 60


def classify_with_caller(
    workspace: Workspace,
    messages: DataFrame,
    key: Sequence[str],
    caller: ChatCaller,
    settings: ChatSettings | None = None,
    batch_size: int | None = None,
    caller_name: str | None = None,
) -> DataFrame:
    """Classify messages with a chat model and return their `key`, `tries`, `reply` and `pred`.

    Replies are checkpointed every `batch_size` messages. By default, batches start at
    `PORTION_SIZE` and, for a fast caller, grow to the number of messages it handles in a minute.

    A rerun sends only messages with no stored reply for their current text. Messages that exhaust
    their retries get a null reply, are quarantined and are retried in the next run.
    Changing the model, temperature, examples or `caller_name` (by default the caller's qualified
    Python name) invalidates the stored replies.
    """
    settings = settings or ChatSettings()
    caller_name = caller_name or _get_qualified_name(caller)
    cache_key = [
        caller_name,
        settings.model_name,
        settings.temperature,
        settings.examples,
    ]
    reply_log = workspace.table("predictions", "chat")
    has_reply = col("reply").isNotNull()
    join_keys = [*key, "prompt_key"]

    prompts = messages.select(*key, truncate_message("body_clean").alias("body_clean"))
    pending = prompts = prompts.withColumn("prompt_key", digest("body_clean"))
    run_no = 1
    if reply_log.is_made_from(cache_key):
        pending = prompts.join(reply_log.read().filter(has_reply), join_keys, "anti")
        run_no += reply_log.current().manifest["run_no"]
    target_seconds = _CHECKPOINT_INTERVAL_SECONDS if batch_size is None else 0
    bucket_size = PORTION_SIZE if batch_size is None else batch_size
    for batch in _iter_batches(pending, key, bucket_size, target_seconds):
        replies = call_chat_model(batch, caller, settings)
        log_entries = replies.drop("body_clean").withColumn("run_no", lit(run_no))
        write_fn = (
            reply_log.append if reply_log.is_made_from(cache_key) else reply_log.publish
        )
        write_fn(log_entries, run_no=run_no, recipe=cache_key)

    results = reply_log.read().filter(has_reply | (col("run_no") == run_no))
    if run_no > 1:
        results = results.join(prompts, join_keys, "semi")
    failed = results.filter(~has_reply).select(*key, "tries", "failure")
    workspace.quarantine("chat_failures").publish(failed)
    return results.select(*key, "tries", "reply", "pred")


def _get_qualified_name(caller: ChatCaller) -> str:
    """Return the qualified name of a function or an object's class; lambdas add a line number."""
    caller = getattr(caller, "func", caller)
    target = caller if hasattr(caller, "__qualname__") else type(caller)
    line_suffix = (
        f":{target.__code__.co_firstlineno}" if target.__name__ == "<lambda>" else ""
    )
    return f"{target.__module__}.{target.__qualname__}{line_suffix}"


def _iter_batches(
    df: DataFrame, key: Sequence[str], bucket_size: int, target_seconds: float
) -> Iterator[DataFrame]:
    """Hash rows into buckets of about `bucket_size` rows and yield batches of one or more buckets.

    Multiple buckets are materialized first, so each batch reads only its own partition directories.
    A batch is sized to take `target_seconds` at the consumer's latest throughput, capped at the
    number of buckets already processed. Its task count depends on the available cores and its own
    size, not the size of the whole input.
    """
    spark = df.sparkSession

    def repartition_batch(batch: DataFrame, buckets_per_batch: int) -> DataFrame:
        cores = spark.sparkContext.defaultParallelism
        return batch.repartition(
            max(cores, min(get_parallelism(spark), buckets_per_batch)), *key
        )

    n_buckets = math.ceil(df.count() / bucket_size)
    if n_buckets <= 1:
        yield repartition_batch(df, 1)
        return
    bucket_id = pmod(xxhash64(*key), lit(n_buckets))
    bucketed = materialize(
        df.withColumn("portion", bucket_id), partition_by=["portion"]
    )
    n_done, buckets_per_batch = 0, 1
    while n_done < n_buckets:
        in_batch = col("portion").between(n_done, n_done + buckets_per_batch - 1)
        start = monotonic()
        yield repartition_batch(
            bucketed.filter(in_batch).drop("portion"), buckets_per_batch
        )
        n_done += buckets_per_batch
        target_buckets = int(buckets_per_batch * target_seconds / (monotonic() - start))
        buckets_per_batch = max(1, min(target_buckets, n_done, n_buckets - n_done))


def score_with_plugin(
    workspace: Workspace,
    messages: DataFrame,
    key: Sequence[str],
    load_model: Callable[[], BatchModel],
    batch_size: int = 256,
) -> DataFrame:
    """Score messages with a custom batch model; write and return `key`, `score` and `pred`."""
    scored = score_with_model(messages, load_model, batch_size)
    return workspace.table("predictions", "plugin").publish(
        scored.select(*key, "score", "pred")
    )
