"""Score messages with any model that takes a batch of texts and returns two logits per text."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from numpy.typing import ArrayLike
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType

from mailsift.functions.common import null_to_empty
from mailsift.functions.scores import predict, sigmoid

BatchModel = Callable[[Sequence[str]], ArrayLike]


def score_with_model(
    messages: DataFrame, load_model: Callable[[], BatchModel], batch_size: int = 256
) -> DataFrame:
    """Add `score` and `pred`. Each Python worker calls `load_model` once and caches the model."""

    def make_predict_fn() -> Callable[[np.ndarray], np.ndarray]:
        model = load_model()

        def predict_margins(texts: np.ndarray) -> np.ndarray:
            logits = np.asarray(model(texts.tolist()), dtype=np.float64)
            if logits.shape != (len(texts), 2):
                raise ValueError(
                    f"Expected {len(texts)} pairs of logits, not {logits.shape}."
                )
            return logits[:, 1] - logits[:, 0]

        return predict_margins

    margin_udf = predict_batch_udf(
        make_predict_fn, return_type=DoubleType(), batch_size=batch_size
    )
    scored = messages.withColumn(
        "score", sigmoid(margin_udf(null_to_empty("body_clean")))
    )
    return scored.withColumn("pred", predict(col("score")))
