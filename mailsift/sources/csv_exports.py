"""Parse CSV mail exports. Each input row holds an entire file with its own header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    get,
    inline,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from mailsift.functions.common import bind_once, null_to_empty
from mailsift.functions.csv_text import (
    parse_csv_fields,
    split_csv_records,
    quotes_are_closed,
)
from mailsift.functions.labels import binary_label
from mailsift.operators.ordering import (
    estimate_quantile_edges,
    with_running_totals,
    with_buckets,
)
from mailsift.sources.feeds import message_id
from mailsift.sources.schemas import TableSpec

EXPORT_RECORD = TableSpec(
    "export_record",
    {"id": "string", "subject": "string", "body": "string", "label": "string"},
    optional=("id", "subject"),
)


def parse_exports(files_df: DataFrame) -> DataFrame:
    """Parse CSV files into one row per record, or a single row for a rejected file.

    Accepted records have the columns of `EXPORT_RECORD` and a null `reason`. Rejected records
    and files have a `reason` and their `rejected_text`; `record_no` is null for a rejected file.
    """
    text = col("file_text")
    header_and_records = bind_once(
        split_csv_records(null_to_empty(text)),
        lambda records: struct(
            parse_csv_fields(null_to_empty(get(records, 0))).alias("header"),
            F.slice(records, 2, size(records)).alias("records"),
        ),
    )
    validated_df = files_df.select("*", inline(array(header_and_records))).withColumn(
        "file_reason", _file_rejection_reason(col("file_name"), text, col("header"))
    )
    is_valid_file = col("file_reason").isNull()
    raw_records = when(is_valid_file, col("records")).otherwise(array(text))
    records_df = validated_df.select(
        "file_no",
        "file_name",
        "header",
        "file_reason",
        posexplode(raw_records).alias("at", "piece"),
    ).withColumn("fields", when(is_valid_file, parse_csv_fields(col("piece"))))

    has_wrong_field_count = size("fields") != size("header")
    reason = coalesce("file_reason", when(has_wrong_field_count, "wrong_field_count"))
    return records_df.select(
        "file_no",
        "file_name",
        when(is_valid_file, col("at") + 1).alias("record_no"),
        *[
            when(reason.isNull(), _get_field(name)).alias(name)
            for name in EXPORT_RECORD.columns
        ],
        reason.alias("reason"),
        when(reason.isNotNull(), col("piece")).alias("rejected_text"),
    )


def with_ids_and_labels(parsed_df: DataFrame) -> DataFrame:
    """Normalize the ids and labels of valid records using the same rules as the mail feed."""
    resolved_id = when(col("reason").isNull(), message_id(col("id"), col("body")))
    return parsed_df.withColumns(
        {"id": resolved_id, "label": binary_label(col("label"))}
    )


def with_row_numbers(records_df: DataFrame) -> DataFrame:
    """Add a zero-based `row_no`, ordered by `file_no` and `record_no`."""
    bucketed_df = with_buckets(
        records_df, "file_no", estimate_quantile_edges(records_df, "file_no")
    )
    numbered_df = with_running_totals(
        bucketed_df, [], ["file_no", "record_no"], {"place": lit(1)}
    )
    return numbered_df.select((col("place") - 1).alias("row_no"), *records_df.columns)


def get_rejections(parsed_df: DataFrame) -> DataFrame:
    """Return rejected files and records with their rejection reason and raw text."""
    return parsed_df.filter(col("reason").isNotNull()).select(
        "file_no", "file_name", "record_no", "reason", "rejected_text"
    )


def _file_rejection_reason(file_name: Column, text: Column, header: Column) -> Column:
    required = [
        column
        for column in EXPORT_RECORD.columns
        if column not in EXPORT_RECORD.optional
    ]
    return (
        when(~file_name.endswith(".csv"), "not_csv")
        .when(null_to_empty(text) == "", "empty_file")
        .when(~quotes_are_closed(text), "unclosed_quote")
        .when(size(array_except(lit(required), header)) > 0, "missing_column")
    )


def _get_field(name: str) -> Column:
    """Return the value of the first CSV column called `name`, or null if empty or missing."""
    value = get("fields", array_position("header", name).cast("int") - 1)
    return when(value != "", value).cast(EXPORT_RECORD.columns[name])
