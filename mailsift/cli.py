"""Command-line interface: ingest, preprocess, train, evaluate, run-all and query."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from mailsift.functions.terms import Analyzer
from mailsift.functions.text import ALL_PLACEHOLDERS
from mailsift.jobs.evaluate import MANUAL_RUN, evaluate, evaluate_exported
from mailsift.jobs.ingest import EXPORT_FEED, ingest
from mailsift.jobs.preprocess import preprocess
from mailsift.jobs.run_all import run_all
from mailsift.jobs.train import train
from mailsift.models.registry import CLASSICAL_MODELS, MODEL_NAMES
from mailsift.operators.cleaning import CleaningConfig
from mailsift.operators.metrics import classification_report
from mailsift.operators.splits import DEFAULT_SEED, SplitConfig
from mailsift.operators.vocabulary import FeatureConfig
from mailsift.plans.catalog import QUERIES
from mailsift.session import build_session
from mailsift.sources.feeds import FEEDS, MESSAGE_KEY, SOURCES
from mailsift.sources.schemas import CORPUS, CORPUS_KEY, LABEL_FIXES, SPLITS, TableSpec
from mailsift.sources.tables import read_table, table_format, write_table
from mailsift.sources.workspace import Workspace

_MAX_DISPLAY_ROWS = 50
_FEEDS_BY_NAME = {feed.name: feed for feed in (*FEEDS, EXPORT_FEED)}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show a summary of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("mailsift").setLevel(logging.INFO)
    args.run(build_session(), args).show(_MAX_DISPLAY_ROWS, truncate=60)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="mailsift")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, reads_inputs: bool
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        if reads_inputs:
            command.add_argument(
                "--data-dir", required=True, help="folder of the input tables"
            )
        command.add_argument(
            "--work-dir", required=name != "query", help="root of the workspace"
        )
        return command

    command = add_command("ingest", _ingest, reads_inputs=True)
    command.add_argument(
        "--sources", nargs="+", choices=_FEEDS_BY_NAME, default=SOURCES
    )
    command.add_argument(
        "--sample", type=int, help="land this many random messages per source"
    )
    command.add_argument(
        "--force", action="store_true", help="replace finished raw tables"
    )
    command.add_argument("--seed", type=int, default=DEFAULT_SEED)

    command = add_command("preprocess", _preprocess, reads_inputs=True)
    command.add_argument(
        "--sources", nargs="+", choices=_FEEDS_BY_NAME, default=SOURCES
    )
    command.add_argument("--label-fixes", help="a table of corrections to apply first")
    command.add_argument("--keep-case", action="store_true")
    command.add_argument("--keep-html", action="store_true")
    placeholder_names = [placeholder.name for placeholder in ALL_PLACEHOLDERS]
    command.add_argument(
        "--placeholders",
        nargs="*",
        choices=placeholder_names,
        default=CleaningConfig.placeholders,
    )
    command.add_argument("--min-length", type=int, default=CleaningConfig.min_length)
    command.add_argument("--max-length", type=int, default=CleaningConfig.max_length)
    command.add_argument("--val-size", type=float, default=SplitConfig.val_size)
    command.add_argument("--test-size", type=float, default=SplitConfig.test_size)
    command.add_argument("--seed", type=int, default=DEFAULT_SEED)

    command = add_command("train", _train, reads_inputs=False)
    command.add_argument("--model", choices=MODEL_NAMES, default="lr")
    command.add_argument(
        "--corpus", help="a corpus table to use in place of the dataset"
    )
    command.add_argument("--checkpoint-dir")
    command.add_argument("--max-features", type=int, default=FeatureConfig.max_features)
    command.add_argument("--analyzer", choices=("word", "char"), default=Analyzer.unit)
    command.add_argument("--ngram-min", type=int, default=Analyzer.ngram_min)
    command.add_argument("--ngram-max", type=int, default=Analyzer.ngram_max)
    command.add_argument(
        "--token-pattern", default=Analyzer.token_pattern, help="matches a word"
    )
    command.add_argument(
        "--tokenizer", help="module:function from a text column to its words"
    )
    command.add_argument("--stop-words", nargs="*", default=())
    command.add_argument(
        "--sublinear-tf", action="store_true", help="count c uses as 1 + ln(c)"
    )
    doc_freq_kwargs = {
        "type": json.loads,
        "help": "a number of messages, such as 2, or a share, such as 0.4",
    }
    command.add_argument("--min-df", default=FeatureConfig.min_df, **doc_freq_kwargs)
    command.add_argument("--max-df", default=FeatureConfig.max_df, **doc_freq_kwargs)
    command.add_argument("--epochs", type=int, help="for bilstm")
    command.add_argument("--batch-size", type=int, help="for bilstm")
    command.add_argument("--learning-rate", type=float, help="for xgb and bilstm")
    command.add_argument(
        "--options", type=json.loads, default={}, help='e.g. {"n_trees": 100}'
    )
    command.add_argument("--seed", type=int, default=DEFAULT_SEED)

    command = add_command("evaluate", _evaluate, reads_inputs=False)
    command.add_argument("--model", default="lr")
    command.add_argument(
        "--corpus", help="a corpus table to use in place of the dataset"
    )
    command.add_argument("--split", choices=SPLITS, default="test")
    command.add_argument(
        "--run-id", default=MANUAL_RUN, help="the leaderboard row to write"
    )
    model_source = command.add_mutually_exclusive_group()
    model_source.add_argument("--checkpoint-dir", help="a folder that train saved to")
    model_source.add_argument(
        "--exported-dir", help="a folder with saved_models and saved_terms"
    )

    command = add_command("run-all", _run_all, reads_inputs=True)
    command.add_argument(
        "--models", nargs="+", choices=MODEL_NAMES, default=CLASSICAL_MODELS
    )
    command.add_argument("--keep-html", action="store_true")
    command.add_argument("--seed", type=int, default=DEFAULT_SEED)

    command = add_command("query", _query, reads_inputs=True)
    command.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="%(choices)s"
    )
    command.add_argument(
        "--output", help="a new .parquet, .pq or .csv path for all result rows"
    )
    return parser


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Land the feeds as raw tables."""
    workspace = Workspace(spark, args.work_dir)
    feeds = [_FEEDS_BY_NAME[name] for name in args.sources]
    ingested = ingest(
        workspace, args.data_dir, feeds, args.sample, args.force, args.seed
    )
    return ingested.groupBy("source_dataset").count()


def _preprocess(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean, deduplicate and split the feeds into the processed dataset."""
    cleaning_config = CleaningConfig(
        lower=not args.keep_case,
        strip_html=not args.keep_html,
        min_length=args.min_length,
        max_length=args.max_length,
        placeholders=tuple(args.placeholders),
    )
    split_config = SplitConfig(args.val_size, args.test_size, args.seed)
    workspace = Workspace(spark, args.work_dir)
    feeds = [_FEEDS_BY_NAME[name] for name in args.sources]
    fixes = (
        read_table(spark, args.label_fixes, LABEL_FIXES) if args.label_fixes else None
    )
    dataset = preprocess(
        workspace, args.data_dir, cleaning_config, split_config, feeds, fixes
    )
    return dataset.groupBy("split").count()


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train, validate and save one model."""
    workspace = Workspace(spark, args.work_dir)
    token_args = (args.token_pattern, args.tokenizer, args.stop_words)
    analyzer = Analyzer(
        args.analyzer, args.ngram_min, args.ngram_max, *token_args, args.sublinear_tf
    )
    feature_config = FeatureConfig(
        args.max_features, analyzer, args.min_df, args.max_df
    )
    hyperparams = ("epochs", "batch_size", "learning_rate")
    options = args.options | {
        n: getattr(args, n) for n in hyperparams if getattr(args, n) is not None
    }
    dataset, key = _load_dataset(workspace, args.corpus)
    scores = train(
        workspace,
        dataset,
        key,
        args.model,
        feature_config,
        args.checkpoint_dir,
        args.seed,
        **options,
    )
    return classification_report(scores)


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score a split with a saved model and publish its reports and leaderboard row."""
    workspace = Workspace(spark, args.work_dir)
    dataset, _ = _load_dataset(workspace, args.corpus)
    if args.exported_dir:
        models = [args.model]
        return evaluate_exported(
            workspace, dataset, args.exported_dir, models, args.split, args.run_id
        )
    return evaluate(
        workspace, dataset, args.model, args.split, args.checkpoint_dir, args.run_id
    )


def _run_all(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run everything from the feeds to the leaderboard."""
    workspace = Workspace(spark, args.work_dir)
    return run_all(workspace, args.data_dir, args.models, args.seed, not args.keep_html)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query."""
    query = QUERIES[args.name]
    if args.output:
        table_format(args.output)
    writes_tables = "work_dir" in inspect.signature(query).parameters
    result = query(spark, args.data_dir, *([args.work_dir] if writes_tables else []))
    if not args.output:
        return result
    write_table(result, args.output)
    return read_table(spark, args.output, TableSpec(args.name, dict(result.dtypes)))


def _load_dataset(
    workspace: Workspace, corpus_path: str | None
) -> tuple[DataFrame, Sequence[str]]:
    """Return the given corpus, or the workspace dataset by default, and its key columns."""
    if corpus_path:
        return read_table(workspace.spark, corpus_path, CORPUS), CORPUS_KEY
    return workspace.dataset.read(), MESSAGE_KEY
