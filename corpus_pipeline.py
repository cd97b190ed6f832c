"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
the `labels` and `benchmark` tables. Every stage except the last preserves its input columns,
including extra columns of any name. All stages accept an empty DataFrame.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, length, struct, when, xxhash64

from mailsift.llm.decontamination import remove_leaks
from mailsift.llm.language import fit_language_model, identify_languages
from mailsift.llm.near_duplicates import drop_near_duplicates
from mailsift.llm.quality import fit_quality_model, score_quality
from mailsift.llm.queries import packed_pieces
from mailsift.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from mailsift.session import build_session
from mailsift.sources.schemas import TableSpec
from mailsift.sources.tables import load, locate_table
from mailsift.sources.workspace import Workspace

MIN_QUALITY = 0.5
MIN_LANGUAGE_SCORE = 0.4


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled ones.

    Null text is scored as empty, and duplicates get the same result. With no labels, keep all rows.
    """
    model = fit_quality_model(docs, load(spark, sf_dir, LABELS))
    scored = score_quality(_pack_row_as_struct(docs), model)
    return scored.filter(col("score") >= MIN_QUALITY).select("document.*")


def keep_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or are not mainly in one of the known languages.

    The model is trained on documents that have a `lang` and applied to every document. Duplicates
    get the same result. If no document has a `lang`, there is no training data and all are kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs
    identified = identify_languages(_pack_row_as_struct(docs), model)
    return identified.filter(col("score") >= MIN_LANGUAGE_SCORE).select("document.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with at least 80% five-word shingle similarity, keeping the lowest id.

    Identical rows collapse to one. Null and empty texts never count as near-duplicates.
    """
    return drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages from the texts and drop documents that are mostly contaminated.

    `n_chars` is recomputed for modified texts. Other rows, including null texts, are unchanged.
    """
    cleaned = remove_leaks(_pack_row_as_struct(docs), load(spark, sf_dir, BENCHMARK))
    document, text = col("document"), col("text")
    updated = document.withField("text", text).withField(
        "n_chars", length(text).cast("bigint")
    )
    result = when(text != document["text"], updated).otherwise(document)
    return cleaned.select(result.alias("document")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences; null or empty text yields only the EOS token.

    Returns the segments with their token ids, which `build_padded_sequences` joins for training.
    """
    return packed_pieces(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_clear_language),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply all stages to `documents`, storing each result as Parquet under the stage's name.

    A rerun in the same `work_dir` resumes at the first stage that did not finish, or whose input
    files or threshold changed. `work_dir` defaults to a new directory in the shared scratch space.
    """
    workspace = Workspace(spark, work_dir)
    fingerprint = partial(_table_files_fingerprint, spark, sf_dir)
    stage_deps = {
        "quality": [fingerprint(LABELS), MIN_QUALITY],
        "language": MIN_LANGUAGE_SCORE,
        "decontamination": fingerprint(BENCHMARK),
    }
    docs = load(spark, sf_dir, DOCUMENTS, spread=True)
    upstream = fingerprint(DOCUMENTS)
    for name, stage in STAGES:
        table = workspace.table(name)
        docs = table.ensure(
            [upstream, stage_deps.get(name)], partial(stage, spark, docs, sf_dir)
        )
        upstream = table.current().path
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline, then print each stage's row count and output path."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack documents."
    )
    parser.add_argument(
        "--data-dir", required=True, help="holds documents, labels and benchmark"
    )
    parser.add_argument("--work-dir", required=True, help="receives a table per stage")
    args = parser.parse_args(argv)
    workspace = Workspace(build_session(), args.work_dir)
    run(workspace.spark, args.data_dir, workspace.root)
    for name, _ in STAGES:
        table = workspace.table(name)
        print(f"{name}: {table.read().count():,} rows in {table.current().path}")


def _table_files_fingerprint(
    spark: SparkSession, data_dir: str, table: TableSpec
) -> int | None:
    """Hash the paths, sizes and modification times of a table's files without opening them."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(locate_table(spark, data_dir, table))
    return files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]


def _pack_row_as_struct(docs: DataFrame) -> DataFrame:
    """Wrap each row in a struct so columns added by an operator cannot overwrite input columns."""
    return docs.select(struct("*").alias("document"), "text")


if __name__ == "__main__":
    main()
