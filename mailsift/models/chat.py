"""Classify messages with a chat model, invoked through a user-supplied callable."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from mailsift.functions.prompts import (
    FEW_SHOT_EXAMPLES,
    build_chat_turns,
    truncate_message,
    reply_label,
)
from mailsift.operators.replies import MAX_TRIES


@dataclass(frozen=True)
class ChatSettings:
    """Settings passed to the caller with each prompt. `concurrency` caps in-flight requests per task."""

    model_name: str | None = None
    temperature: float = 0.0
    max_tries: int = MAX_TRIES
    pause_seconds: float = 2.0
    concurrency: int = 1
    examples: Sequence[tuple[str, str]] = FEW_SHOT_EXAMPLES

    def __post_init__(self) -> None:
        if min(self.max_tries, self.concurrency) < 1:
            raise ValueError("max_tries and concurrency are at least 1.")


# Takes the chat turns, as dicts with `role` and `content`, and returns the reply or raises.
ChatCaller = Callable[[list[dict[str, str]], ChatSettings], str]


def call_chat_model(
    messages: DataFrame, caller: ChatCaller, settings: ChatSettings
) -> DataFrame:
    """Add `tries`, `reply`, `failure` (the last error, if every attempt failed) and `pred`.

    Every action on the result resends the requests, so write it out once and read it back.
    """
    send_request = partial(_call_with_retries, caller, settings)

    @arrow_udf("struct<tries:int,reply:string,failure:string>")
    def chat_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        result_type = pa.struct(
            {"tries": pa.int32(), "reply": pa.string(), "failure": pa.string()}
        )
        with ThreadPoolExecutor(settings.concurrency) as pool:
            map_fn = pool.map if settings.concurrency > 1 else map
            for prompts in batches:
                yield pa.array(
                    list(map_fn(send_request, prompts.to_pylist())), result_type
                )

    prompt = build_chat_turns(truncate_message("body_clean"), settings.examples)
    answer = chat_udf.asNondeterministic()(prompt)
    with_replies = messages.withColumn("answer", answer).select(
        *messages.columns, "answer.*"
    )
    return with_replies.withColumn("pred", reply_label("reply"))


def _call_with_retries(
    caller: ChatCaller, settings: ChatSettings, turns: list[dict[str, str]]
) -> tuple:
    for attempt in range(1, settings.max_tries + 1):
        if attempt > 1 and settings.pause_seconds:
            time.sleep(settings.pause_seconds)
        try:
            reply = caller([dict(turn) for turn in turns], settings)
        except Exception as error:
            failure = f"{type(error).__name__}: {error}"
        else:
            if isinstance(reply, str):
                return attempt, reply, None
            failure = f"The caller returned {type(reply).__name__} instead of text."
    return attempt, None, failure
