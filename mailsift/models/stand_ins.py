"""Stub models for testing jobs that take a user-supplied model, without a service or a GPU."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from itertools import islice

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from mailsift.models.chat import ChatSettings
from mailsift.models.plugin import BatchModel
from mailsift.operators.sequences import MAX_SEQUENCE_LENGTH
from mailsift.runtime import new_scratch_path
from mailsift.sources.files import SharedPath


class KeywordCaller:
    """A stub chat caller that replies based on keywords and simulates failures to exercise retries.

    A message fails on the first attempt if its length is 9 modulo 10, and on every attempt if its
    length is 49 modulo 50.
    """

    def __init__(self) -> None:
        self._failed_once: set[str] = set()

    def __call__(self, turns: list[dict[str, str]], settings: ChatSettings) -> str:
        message = turns[-1]["content"]
        if len(message) % 50 == 49:
            raise ConnectionError("simulated outage")
        if len(message) % 10 == 9 and message not in self._failed_once:
            self._failed_once.add(message)
            raise TimeoutError("simulated timeout")
        self._failed_once.discard(message)
        if "<url>" in message:
            return "Phishing."
        return "1" if "verify" in message else "legitimate"


def make_extreme_weight_loader(terms: DataFrame) -> Callable[[], BatchModel]:
    """Return a loader for a batch model whose logits are a text's strongest word weight per class.

    As with a real checkpoint, each worker reads the weights from shared storage.
    """
    folder = new_scratch_path(terms.sparkSession, "weights")
    terms.filter(~col("term").contains(" ")).select("term", "weight").write.parquet(
        folder
    )
    uri = SharedPath(terms.sparkSession, folder).uri()

    def load_model() -> BatchModel:
        weights = dict(zip(*pq.read_table(uri).to_pydict().values(), strict=True))
        word_pattern = re.compile(r"\w{2,}")

        def compute_logits(text: str) -> tuple[float, float]:
            words = islice(word_pattern.findall(text.lower()), MAX_SEQUENCE_LENGTH)
            word_weights = [weights.get(token, 0.0) for token in words] or [0.0]
            return -min(word_weights), max(word_weights)

        def predict_batch(texts: Sequence[str]) -> list[tuple[float, float]]:
            return [compute_logits(text) for text in texts]

        return predict_batch

    return load_model
