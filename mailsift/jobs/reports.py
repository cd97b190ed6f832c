"""Read and write a workspace's model evaluation reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower, regexp_replace
from pyspark.sql.types import StructType

from mailsift.runtime import map_concurrently
from mailsift.sources.tables import FORMAT_OPTIONS
from mailsift.sources.versions import Version, VersionedFolder
from mailsift.sources.workspace import Workspace

_MAX_FOLDER_NAME_LENGTH = 60


class ModelReports:
    """Stores each evaluation as a version with one table per report, partitioned by model."""

    def __init__(self, workspace: Workspace) -> None:
        self._evaluations = VersionedFolder(
            workspace.spark, workspace.path("reports", "models")
        )

    def publish(self, metrics: DataFrame, **tables: DataFrame) -> DataFrame:
        """Write each report once for all models and return `metrics`, which is stored as JSON."""
        path = self._evaluations.begin()
        spark = self._evaluations.spark
        reports = {
            name: df.withColumn("of", _safe_folder_name(col("model")))
            for name, df in {"metrics": metrics, **tables}.items()
        }

        def write_report(name: str) -> None:
            writer = reports[name].write.options(
                **FORMAT_OPTIONS[_get_report_format(name)]
            )
            writer.save(f"{path}/{name}", _get_report_format(name), partitionBy="of")

        map_concurrently(spark, write_report, reports)
        schemas = {name: df.schema.jsonValue() for name, df in reports.items()}
        return self._table(self._evaluations.commit(path, schemas), "metrics").drop(
            "of"
        )

    def read(self, model: str, report_name: str) -> DataFrame:
        """Read 'metrics', 'confusion_matrix' or 'pr_curve' from the model's latest evaluation."""
        model_filter = (col("of") == _safe_folder_name(lit(model))) & (
            col("model") == model
        )
        for version in self._evaluations.finished():
            if not self._table(version, "metrics").filter(model_filter).isEmpty():
                return self._table(version, report_name).filter(model_filter).drop("of")
        raise FileNotFoundError(f"Model {model!r} has not been evaluated.")

    def _table(self, version: Version, name: str) -> DataFrame:
        schema = StructType.fromJson(version.manifest[name])
        return self._evaluations.spark.read.load(
            f"{version.path}/{name}", _get_report_format(name), schema
        )


def _get_report_format(name: str) -> str:
    return "json" if name == "metrics" else "parquet"


def _safe_folder_name(model: Column) -> Column:
    """Sanitise a model name for use as a directory name on any file system."""
    return regexp_replace(lower(model), r"^$|[^\w.-]", "_").substr(
        1, _MAX_FOLDER_NAME_LENGTH
    )
