"""Explicit schemas for the input tables. Types are never inferred from data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

SPLITS = ("train", "val", "test")
SOURCE_TYPES = ("email", "text")
METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc")

# Columns of a cleaned message, excluding the raw body.
CLEAN_MESSAGE = (
    "source_dataset",
    "row_no",
    "id",
    "source_type",
    "subject",
    "body_is_html",
    "body_clean",
    "label",
)


class SchemaError(ValueError):
    """Raised when a required column is missing or a column's type does not match the schema."""


@dataclass(frozen=True)
class TableSpec:
    """A table's name, column types and optional columns that input files may omit."""

    name: str
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())


MAIL_FEED = TableSpec(
    "mail_feed",
    {
        "row_no": "bigint",
        "id": "string",
        "subject": "string",
        "body": "string",
        "label": "string",
    },
    optional=("id", "subject"),
)

ANALYST_FEED = TableSpec(
    "analyst_feed",
    {
        "row_no": "bigint",
        "id": "string",
        "source_type": "string",
        "subject": "string",
        "body": "string",
        "body_is_html": "boolean",
        "label": "int",
        "captured_at": "timestamp_ntz",
    },
    optional=("id", "source_type", "subject", "body_is_html", "captured_at"),
)

EXPORT_FILES = TableSpec(
    "export_files", {"file_no": "bigint", "file_name": "string", "file_text": "string"}
)

LABEL_FIXES = TableSpec(
    "label_fixes",
    {
        "fix_no": "bigint",
        "id": "string",
        "verdict": "string",
        "decided_at": "timestamp_ntz",
    },
)

CORPUS = TableSpec(
    "corpus",
    {
        "msg_no": "bigint",
        "id": "string",
        "source_dataset": "string",
        "source_type": "string",
        "subject": "string",
        "body_is_html": "boolean",
        "body_clean": "string",
        "label": "int",
        "split": "string",
    },
)
CORPUS_KEY = ("msg_no",)

MODEL_OUTPUTS = TableSpec(
    "model_outputs",
    {
        "output_no": "bigint",
        "model": "string",
        "run_id": "string",
        "split": "string",
        "msg_no": "bigint",
        "label": "int",
        "probability": "double",
        "margin": "double",
        "logits": "array<double>",
    },
    optional=("probability", "margin", "logits"),
)

CHAT_CALLS = TableSpec(
    "chat_calls",
    {"call_no": "bigint", "msg_no": "bigint", "reply": "string", "failure": "string"},
    optional=("failure",),
)

LEADERBOARD_LOG = TableSpec(
    "leaderboard_log",
    {
        "entry_no": "bigint",
        "model": "string",
        "run_id": "string",
        "metrics": f"struct<{','.join(f'{metric}:double' for metric in METRICS)}>",
        "extras": "array<struct<metric:string,amount:double>>",
    },
    optional=("extras",),
)

SAVED_MODELS = TableSpec("saved_models", {"model": "string", "intercept": "double"})

SAVED_TERMS = TableSpec(
    "saved_terms",
    {"term": "string", "model": "string", "idf": "double", "weight": "double"},
)

WORD_PIECES = TableSpec("word_pieces", {"piece": "string", "piece_id": "bigint"})
