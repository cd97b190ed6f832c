"""Predefined queries that run each operator on a full table and return per-row summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    length,
    sha2,
    size,
    sort_array,
)

from mailsift.llm.decontamination import find_leaks
from mailsift.llm.extraction.main_text import extract_main_text
from mailsift.llm.language import fit_language_model, identify_languages
from mailsift.llm.licence_templates import FAMILIES, TEMPLATES
from mailsift.llm.licences import scan_licences
from mailsift.llm.near_duplicates import near_duplicate_groups
from mailsift.llm.packing import pack_documents
from mailsift.llm.quality import fit_quality_model, score_quality
from mailsift.llm.shingles import JaccardSimilarity
from mailsift.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from mailsift.llm.token_store import read_token_store, write_token_store
from mailsift.llm.tokens import TextEncoder, tokenizer_file
from mailsift.llm.warc import pages_to_chunks, read_archives, write_archives
from mailsift.runtime import new_scratch_path
from mailsift.sources.tables import load

TOKENIZER = "word_bpe_49k.json"


def archive_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Archive all pages with deduplicated payloads, then read back the record metadata."""
    folder = folder or new_scratch_path(spark, "archives")
    write_archives(pages_to_chunks(load(spark, data_dir, PAGES)), folder)
    return (
        read_archives(spark, folder)
        .filter("is_last")
        .select(
            col("source_id").alias("page_id"),
            "payload_bytes",
            "payload_digest",
            "record_type",
            col("refers_to_source_id").alias("refers_to"),
        )
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a fifth of the documents from training."""
    documents = load(spark, data_dir, DOCUMENTS, spread=True)
    held_out = _assign_fold(5) == 0
    model = fit_language_model(documents.filter(~held_out))
    return identify_languages(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("spans").alias("n_spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(load(spark, data_dir, PAGES, spread=True)).select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise benchmark contamination per document: overlapping words and matched items."""
    documents = load(spark, data_dir, DOCUMENTS, spread=True)
    return find_leaks(documents, load(spark, data_dir, BENCHMARK)).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licences and report the positions of licence family matches."""
    family_ids = [TEMPLATES.index(template) for template in FAMILIES]
    base_matches = F.filter("matches", lambda match: match["template"].isin(family_ids))
    return scan_licences(load(spark, data_dir, DOCUMENTS, spread=True)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        array_join(sort_array(array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a third of the labels from training."""
    documents = load(spark, data_dir, DOCUMENTS, spread=True)
    held_out = _assign_fold(3) == 1
    model = fit_quality_model(
        documents, load(spark, data_dir, LABELS).filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the piece metadata."""
    return packed_pieces(load(spark, data_dir, DOCUMENTS, spread=True)).drop("ids")


def packed_pieces(documents: DataFrame) -> DataFrame:
    """Pack documents and return each piece's position, token ids and their checksum."""
    pieces = pack_documents(documents, TextEncoder(tokenizer_file(TOKENIZER), end_id=1))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read them back and summarise each one."""
    folder = folder or new_scratch_path(spark, "tokens")
    encoder = TextEncoder(tokenizer_file(TOKENIZER), end_id=2)
    write_token_store(load(spark, data_dir, DOCUMENTS), encoder, folder)
    checksum = crc32("ids").alias("ids_crc32")
    return read_token_store(spark, folder).select(
        "doc_id", "start", "n_tokens", checksum
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 85%."""
    documents = load(spark, data_dir, DOCUMENTS, spread=True)
    return near_duplicate_groups(documents, JaccardSimilarity(percent=85))


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds
