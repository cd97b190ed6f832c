"""Tests for ingestion, deduplication and dataset splitting, including job reruns."""

from collections import Counter
from pathlib import Path

import pytest

from mailsift.jobs import preprocess as preprocess_job
from mailsift.jobs.ingest import EXPORT_FEED, ingest
from mailsift.jobs.maintain import validate_dataset
from mailsift.jobs.preprocess import preprocess
from mailsift.operators.cleaning import CleaningConfig
from mailsift.operators.dedup import deduplicate
from mailsift.operators.splits import SplitConfig
from mailsift.plans import datasets, ingestion
from mailsift.plans.cleaning_sql import CLEAN_MESSAGES
from mailsift.plans.datasets_sql import (
    MARKUP_MESSAGES_TO_SPLIT,
    MESSAGES_TO_SPLIT,
    RELABELLED_MESSAGES_TO_SPLIT,
    THREE_SOURCE_MESSAGES_TO_SPLIT,
)
from mailsift.plans.ingestion_sql import INGEST_SOURCES
from mailsift.sources.feeds import MESSAGE_KEY, union_by_name
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    run_sql,
    read_table_rows,
    write_tables,
)


def get_committed_versions(workspace):
    root = Path(workspace.root)
    return {str(path.parent.relative_to(root)) for path in root.rglob("_manifest.json")}


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (datasets.preprocess_corpus, MESSAGES_TO_SPLIT),
        (datasets.preprocess_keep_markup, MARKUP_MESSAGES_TO_SPLIT),
        (datasets.preprocess_with_label_fixes, RELABELLED_MESSAGES_TO_SPLIT),
        (datasets.preprocess_added_source, THREE_SOURCE_MESSAGES_TO_SPLIT),
    ],
    ids=["default", "markup", "fixes", "exports"],
)
def test_dataset_has_expected_messages_and_exact_stratified_splits(
    spark, any_dir, query, sql
):
    dataset = query(spark, any_dir)
    assert_same_rows(dataset.drop("split"), run_sql(any_dir, sql))
    rows = dataset.collect()
    split_counts = Counter((row.label, row.source_dataset, row.split) for row in rows)
    for stratum, n in Counter((row.label, row.source_dataset) for row in rows).items():
        holdout_size = (n + 5) // 10
        sizes = [split_counts[*stratum, split] for split in ("test", "val", "train")]
        assert sizes == [holdout_size, holdout_size, n - 2 * holdout_size]


def test_results_are_independent_of_feed_row_order(spark, small_dir, tmp_path):
    feeds = {
        name: read_table_rows(small_dir, name)[::-1]
        for name in ("mail_feed", "analyst_feed")
    }
    feeds["analyst_feed"] *= 2
    reordered_dir = write_tables(tmp_path, **feeds)
    for query in (datasets.preprocess_corpus, ingestion.sample_per_source):
        assert_same_rows(query(spark, reordered_dir), query(spark, small_dir))


def test_preprocess_writes_quarantine_split_sizes_and_raw_bodies(workspace, small_dir):
    dataset = preprocess(workspace, small_dir)
    unlabelled = run_sql(
        small_dir, f"SELECT * FROM ({CLEAN_MESSAGES}) WHERE label IS NULL"
    )
    assert_same_rows(
        workspace.quarantine("unlabelled").read().select(*unlabelled[0]), unlabelled
    )
    [sizes] = collect_rows(workspace.report("split_sizes", kind="json").read())
    assert sizes == Counter(row.split for row in dataset.collect())
    assert (
        "body" in dataset.columns
        and "body" in workspace.interim("mail_clean").read().columns
    )
    val_df = workspace.spark.read.parquet(
        f"{workspace.dataset.current().path}/split=val"
    )
    assert val_df.count() == sizes["val"]


def test_rerun_recomputes_only_missing_or_changed_stages(
    workspace, small_dir, monkeypatch
):
    def interrupt(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(preprocess_job, "assign_splits", interrupt)
        preprocess(workspace, small_dir)

    def run_and_get_updated_tables(**options):
        before = get_committed_versions(workspace)
        preprocess(workspace, small_dir, **options)
        return {
            version.rpartition("/")[0]
            for version in get_committed_versions(workspace) - before
        }

    final_tables = {"processed/dataset", "reports/split_sizes"}
    assert run_and_get_updated_tables() == final_tables
    assert run_and_get_updated_tables() == set()
    assert run_and_get_updated_tables(splitting=SplitConfig(seed=1)) == final_tables
    updated_tables = run_and_get_updated_tables(cleaning=CleaningConfig(lower=False))
    assert {
        "interim/mail_clean",
        *final_tables,
    } <= updated_tables and "raw/mail" not in updated_tables


def test_committed_raw_table_is_reused_unless_forced(workspace, tmp_path):
    def write_feeds(name, body):
        rows = [{"row_no": 1, "body": body}]
        return write_tables(tmp_path / name, mail_feed=rows, analyst_feed=rows)

    def get_bodies(df):
        return {row.source_dataset: row.body for row in df.collect()}

    old_dir = write_feeds("old", "old")
    new_dir = write_feeds("new", "new")
    assert get_bodies(ingest(workspace, old_dir, ["mail"])) == {"mail": "old"}
    assert get_bodies(ingest(workspace, new_dir)) == {"mail": "old", "analyst": "new"}
    assert get_bodies(ingest(workspace, new_dir, force=True)) == {
        "mail": "new",
        "analyst": "new",
    }
    with pytest.raises(ValueError, match="Unknown source"):
        ingest(workspace, new_dir, ["fax"])


def test_sample_is_sequentially_numbered_subset_of_each_source(spark, any_dir):
    sampled = collect_rows(ingestion.sample_per_source(spark, any_dir))
    ingested = run_sql(any_dir, INGEST_SOURCES)
    rows_by_key = {(row["source_dataset"], row["row_no"]): row for row in ingested}
    for source, n in Counter(source for source, _ in rows_by_key).items():
        source_sample = [row for row in sampled if row["source_dataset"] == source]
        assert sorted(row.pop("draw_no") for row in source_sample) == list(
            range(1, min(n, 100) + 1)
        )
        assert len({row["row_no"] for row in source_sample}) == len(source_sample)
        assert all(
            row.items() <= rows_by_key[source, row["row_no"]].items()
            for row in source_sample
        )
        median_row_no = sorted(
            row_no for name, row_no in rows_by_key if name == source
        )[n // 2]
        assert 30 < sum(row["row_no"] < median_row_no for row in source_sample) < 70
    assert bool(sampled) == bool(rows_by_key)


def test_deduplicate_uses_source_priority_when_optional_columns_are_missing(spark):
    schema = (
        "id string, source_dataset string, subject string, body_clean string, label int"
    )
    archive_df = spark.createDataFrame(
        [("1", "archive", "Rota", "see attached", 0)], schema
    )
    inbox_df = spark.createDataFrame(
        [("2", "inbox", "Rota", "see attached", 1)], schema
    )
    [row] = deduplicate(
        union_by_name([archive_df, inbox_df]), sources=["inbox", "archive"]
    ).collect()
    assert (row.source_dataset, row.label, row.n_copies) == ("inbox", 1, 2)

    email_df = archive_df.selectExpr("*", "'email' AS source_type")
    [row] = deduplicate(
        union_by_name([email_df, inbox_df]), sources=["inbox", "archive"]
    ).collect()
    assert row.source_dataset == "archive"


def test_merge_into_corpus_is_idempotent(spark, workspace, awkward_dir):
    def merge():
        rows = collect_rows(
            datasets.merge_into_corpus(spark, awkward_dir, workspace.root)
        )
        return rows, workspace.report("corpus_merge", kind="json").read().first()

    (first_rows, first_counts), (second_rows, second_counts) = merge(), merge()
    assert_same_rows(second_rows, first_rows)
    assert first_counts.n_inserted == sum(
        row["origin"] != "corpus" for row in first_rows
    )
    assert first_counts.n_skipped > 0
    assert tuple(second_counts) == (0, sum(first_counts))


def test_read_split_prunes_partitions_and_is_idempotent(spark, workspace, small_dir):
    first_df = datasets.read_split(spark, small_dir, workspace.root)
    assert_same_rows(datasets.read_split(spark, small_dir, workspace.root), first_df)
    assert "PartitionFilters: [isnotnull(split_folder" in get_physical_plan(first_df)


def test_relabelling_quarantines_excluded_messages(spark, workspace, awkward_dir):
    relabelled_df = ingestion.relabel_messages(spark, awkward_dir, workspace.root)
    excluded_df = workspace.quarantine("ambiguous").read()
    assert relabelled_df.count() + excluded_df.count() == len(
        run_sql(awkward_dir, INGEST_SOURCES)
    )
    assert (
        excluded_df.filter("old_label IS NOT NULL AND fix_no IS NOT NULL").count() > 0
    )


def test_validation_reports_violation_count_for_every_rule(spark, workspace, small_dir):
    violations = datasets.validate_corpus(spark, small_dir, workspace.root).collect()
    counts = dict(workspace.report("violations_per_rule", kind="json").read().collect())
    assert len(counts) == 8
    assert Counter(counts) == Counter(row.rule for row in violations)


def test_label_fixes_affect_labels_deduplication_and_stratification(
    spark, workspace, tmp_path
):
    bodies = ["twin", "twin", "b", "c", "d", "e"]
    labels = ["1", None, "1", "1", "1", "0"]
    mail = [
        {"row_no": n, "id": f"m{n}", "body": bodies[n], "label": labels[n]}
        for n in range(6)
    ]

    def run_with_fixes(name, **verdicts):
        fixes = [
            {"fix_no": int(msg_id[1]), "id": msg_id, "verdict": verdict}
            for msg_id, verdict in verdicts.items()
        ]
        input_dir = write_tables(
            tmp_path / name, mail_feed=mail, analyst_feed=[], label_fixes=fixes
        )
        rows = datasets.preprocess_with_label_fixes(
            spark, input_dir, workspace.root
        ).collect()
        split_counts = Counter(row.split for row in rows)
        return {
            row.id: (row.old_label, row.label, row.fix_no) for row in rows
        }, split_counts

    unchanged = dict.fromkeys(("m2", "m3", "m4"), (1, 1, None))
    assert run_with_fixes("none") == (
        unchanged | {"m0": (1, 1, None), "m5": (0, 0, None)},
        {"train": 5},
    )
    # The phishing stratum grows from four messages to five, so each 10% split now rounds up to one.
    assert run_with_fixes("some", m0="ambiguous", m1="phishing", m5="phishing") == (
        unchanged | {"m1": (None, 1, 1), "m5": (0, 1, 5)},
        {"train": 3, "val": 1, "test": 1},
    )


def test_added_source_follows_priority_order_and_passes_validation(workspace, tmp_path):
    files = [
        {"file_no": 9, "file_name": "b.csv", "file_text": "body,label\ntwin,1\n"},
        {
            "file_no": 2,
            "file_name": "a.csv",
            "file_text": "body,label\nown,0\nbad\nodd,?\n",
        },
    ]
    mail = [{"row_no": 5, "body": "twin", "label": "0"}]
    input_dir = write_tables(tmp_path / "in", mail_feed=mail, export_files=files)

    def run_with_sources(*sources):
        rows = preprocess(workspace, input_dir, sources=sources).collect()
        return {row.body_clean: (row.source_dataset, row.row_no) for row in rows}

    assert run_with_sources("mail", EXPORT_FEED) == {
        "twin": ("mail", 5),
        "own": ("export", 0),
    }
    assert run_with_sources(EXPORT_FEED, "mail") == {
        "twin": ("export", 2),
        "own": ("export", 0),
    }
    assert workspace.quarantine("mail_exports").read().first().rejected_text == "bad"
    assert validate_dataset(
        workspace, workspace.dataset.read(), MESSAGE_KEY, ["export"]
    ).isEmpty()


def test_reusing_sampled_raw_table_logs_warning(workspace, small_dir, caplog):
    ingest(workspace, small_dir, ["mail"], sample=10)
    assert ingest(workspace, small_dir, ["mail"]).count() == 10
    assert "mail is a sample of 10" in caplog.text
