"""Tests for reading and writing tables. The CSV data is synthetic and deliberately malformed."""

import csv
import io
import itertools
import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from mailsift.jobs.ingest import ingest_exports
from mailsift.runtime import materialize, new_scratch_path
from mailsift.sources.schemas import ANALYST_FEED, MAIL_FEED, SchemaError
from mailsift.sources.tables import load, read_table, write_table
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    default_settings,
    get_physical_plan,
    collect_rows,
)


def test_format_is_inferred_from_file_extension(spark, tmp_path):
    message = {"row_no": 1, "body": "007", "label": "1"}
    df = spark.createDataFrame(to_arrow_table("mail_feed", [message]))
    for suffix in (".csv", ".parquet", ".pq"):
        write_table(df, f"{tmp_path}/table{suffix}")
        assert_same_rows(read_table(spark, f"{tmp_path}/table{suffix}", MAIL_FEED), df)
    with pytest.raises(ValueError, match="Unsupported"):
        write_table(df, f"{tmp_path}/table.json")
    with pytest.raises(ValueError, match="Unsupported"):
        read_table(spark, f"{tmp_path}/table.txt", MAIL_FEED)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    alphabet = 'a",\x00\r\n\\ \ufeff#'
    texts = [
        "".join(t) for n in range(1, 5) for t in itertools.product(alphabet, repeat=n)
    ]
    records = [
        {"row_no": n, "body": text, "label": texts[-n]} for n, text in enumerate(texts)
    ]
    df = spark.createDataFrame(to_arrow_table("mail_feed", records))
    write_table(df, f"{tmp_path}/table.csv")
    assert_same_rows(read_table(spark, f"{tmp_path}/table.csv", MAIL_FEED), df)


@pytest.mark.parametrize(("record_end", "body"), [("\n", "a\r\nb"), ("\r\n", "a\nb")])
def test_csv_columns_are_matched_by_name(spark, tmp_path, record_end, body):
    lines = ["label,folder,body,row_no", '1,inbox,"a\r\nb",7', ""]
    (tmp_path / "mail_feed.csv").write_bytes(record_end.join(lines).encode())
    [row] = collect_rows(load(spark, tmp_path, MAIL_FEED))
    assert row == {"row_no": 7, "id": None, "subject": None, "body": body, "label": "1"}


def test_schema_validation_allows_only_optional_columns_to_be_missing(spark, tmp_path):
    path = f"{tmp_path}/analyst_feed.parquet"
    table = to_arrow_table("analyst_feed", [{"row_no": 1, "body": "x", "label": 1}])
    pq.write_table(table.select(["row_no", "body", "label"]), path)
    assert_same_rows(read_table(spark, path, ANALYST_FEED), table.to_pylist())

    pq.write_table(pa.table({"row_no": [1], "label": ["1"]}), path)
    with pytest.raises(
        SchemaError, match="'body' is missing; column 'label' is string, not int"
    ):
        read_table(spark, path, ANALYST_FEED)


def test_load_repartitions_only_tables_with_too_few_partitions(spark, tmp_path):
    rng = random.Random(0)
    rows = [{"row_no": n, "body": rng.randbytes(1000).hex()} for n in range(1500)]
    single_file_dir = tmp_path / "one piece"
    multi_file_dir = tmp_path / "many"
    single_file_dir.mkdir()
    pq.write_table(
        to_arrow_table("mail_feed", rows), single_file_dir / "mail_feed.parquet"
    )
    repartitioned_df = load(spark, single_file_dir, MAIL_FEED, spread=True)
    write_table(repartitioned_df, f"{multi_file_dir}/mail_feed.parquet")
    assert (
        repartitioned_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    )
    assert "Exchange" not in get_physical_plan(
        load(spark, multi_file_dir, MAIL_FEED, spread=True)
    )


def test_ingest_exports_parses_stdlib_csv_writer_output(spark, workspace):
    rng = random.Random(1)
    bodies = [
        "".join(rng.choices('ab ,"\\\r\n📦', k=rng.randint(1, 9))) for _ in range(300)
    ]
    bodies.append('"quoted",\r\n' * 30_000)
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("label", "body"), *(("1", body) for body in bodies)])
    file = {"file_no": 1, "file_name": "a.csv", "file_text": buffer.getvalue()}
    records = ingest_exports(
        workspace, spark.createDataFrame(to_arrow_table("export_files", [file]))
    )
    assert [row.body for row in records.orderBy("record_no").collect()] == bodies


def test_rejected_exports_are_quarantined_with_raw_text(spark, workspace):
    files = [
        ("a.txt", "body,label\nx,1"),
        ("a.csv", None),
        ("a.csv", 'body,label\n"cut off,1'),
        ("a.csv", "text,label\nx,1"),
        ("a.csv", "body,label\nx,1\ny,1,surplus"),
    ]
    rows = [
        {"file_no": n, "file_name": name, "file_text": text}
        for n, (name, text) in enumerate(files)
    ]
    accepted = ingest_exports(
        workspace, spark.createDataFrame(to_arrow_table("export_files", rows))
    )
    quarantined = (
        workspace.quarantine("mail_exports").read().orderBy("file_no").collect()
    )
    assert [row.body for row in accepted.collect()] == ["x"]
    assert [(row.reason, row.rejected_text) for row in quarantined] == [
        ("not_csv", files[0][1]),
        ("empty_file", None),
        ("unclosed_quote", files[2][1]),
        ("missing_column", files[3][1]),
        ("wrong_field_count", "y,1,surplus"),
    ]


def test_failed_write_preserves_previous_version(spark, workspace):
    table = workspace.table("numbers")
    table.publish(spark.range(3))
    failing_df = spark.range(9).filter(
        when(col("id") < 8, True).otherwise(raise_error("stop"))
    )
    for write in (table.publish, table.append):
        with pytest.raises(PySparkException):
            write(failing_df)
        assert table.read().count() == 3
    table.append(spark.range(2))
    assert table.read().count() == 5
    assert table.publish(table.read().distinct()).count() == 3


def test_uncommitted_data_without_manifest_is_ignored(spark, workspace):
    table = workspace.table("numbers")
    spark.range(3).write.parquet(table.begin())
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.publish(spark.range(1)).count() == 1


def test_concurrent_writers_cannot_commit_same_version(workspace):
    checkpoint = workspace.checkpoint("lr")
    first_path = checkpoint.begin()
    second_path = checkpoint.begin()
    checkpoint.commit(first_path, {"by": "first"})
    with pytest.raises(FileExistsError):
        checkpoint.commit(second_path, {"by": "second"})
    assert checkpoint.current().manifest == {"by": "first"}


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        str(Path(checkpoint_dir.removeprefix("file:"))) in file for file in files
    )


def test_partitioned_scratch_table_has_one_file_per_partition(spark):
    df = spark.range(0, 1000, numPartitions=8).withColumn("portion", col("id") % 5)
    materialized_df = materialize(df, partition_by=["portion"])
    assert len(materialized_df.inputFiles()) == 5
    assert_same_rows(materialized_df, df)


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "table")


def test_default_settings_preserve_user_config_and_reset_on_exit(spark):
    user_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.pivotMaxValues"
    with default_settings(spark, {user_key: "3", unset_key: "5"}):
        assert (spark.conf.get(user_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None
