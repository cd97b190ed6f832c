"""Tests for classification with a custom chat caller or batch model, using synthetic data."""

import os
import time
from collections import Counter
from itertools import count

import pytest

from mailsift.jobs.classify import classify_with_caller, score_with_plugin
from mailsift.models.chat import ChatSettings, call_chat_model
from mailsift.sources.schemas import CORPUS_KEY
from mailsift.sources.versions import StoredTable
from tests.support import assert_same_rows

NO_DELAY_SETTINGS = ChatSettings(pause_seconds=0)


@pytest.fixture
def messages(spark):
    return spark.range(60).selectExpr(
        "id AS msg_no", "concat('note ', id) AS body_clean"
    )


def make_logging_caller(log_path, should_fail=lambda message: False):
    """Return a chat caller that appends each message it receives to a log file."""

    def caller(turns, settings):
        message = turns[-1]["content"]
        with open(log_path, "a") as file:
            file.write(f"{message}\n")
        if should_fail(message):
            raise ConnectionError("down")
        return "legitimate"

    return caller


def test_restart_sends_only_messages_without_stored_predictions(
    workspace, messages, tmp_path, monkeypatch
):
    log_path = tmp_path / "sent.txt"
    original_append = StoredTable.append

    def classify():
        caller = make_logging_caller(log_path)
        return classify_with_caller(
            workspace, messages, CORPUS_KEY, caller, NO_DELAY_SETTINGS, 20
        )

    def append_then_interrupt(*args, **kwargs):
        original_append(*args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "append", append_then_interrupt)
        classify()
    assert 0 < len(log_path.read_text().splitlines()) < 60

    assert sorted(row.msg_no for row in classify().collect()) == list(range(60))
    assert Counter(log_path.read_text().splitlines()) == {
        f"note {n}": 1 for n in range(60)
    }


def test_failed_messages_are_quarantined_and_retried_on_next_run(
    workspace, messages, tmp_path
):
    failures = workspace.quarantine("chat_failures")
    flaky_caller = make_logging_caller(
        tmp_path / "first.txt", lambda message: message == "note 7"
    )
    first_df = classify_with_caller(
        workspace, messages, CORPUS_KEY, flaky_caller, NO_DELAY_SETTINGS
    )
    assert [tuple(row) for row in first_df.filter("pred IS NULL").collect()] == [
        (7, 3, None, None)
    ]
    assert [tuple(row) for row in failures.read().collect()] == [
        (7, 3, "ConnectionError: down")
    ]

    log_path = tmp_path / "second.txt"
    second_df = classify_with_caller(
        workspace,
        messages,
        CORPUS_KEY,
        make_logging_caller(log_path),
        NO_DELAY_SETTINGS,
    )
    assert log_path.read_text() == "note 7\n"
    assert [row.pred for row in second_df.collect()] == [
        0
    ] * 60 and failures.read().isEmpty()


def test_stored_predictions_are_not_reused_across_models(workspace, messages):
    def echo_model_name(turns, settings):
        return settings.model_name

    for name in ("small", "large"):
        df = classify_with_caller(
            workspace, messages, CORPUS_KEY, echo_model_name, ChatSettings(name)
        )
        assert [row.reply for row in df.collect()] == [name] * 60


def test_caller_receives_prompt_and_settings(messages):
    def echo(turns, settings):
        return f"{settings.model_name} {len(turns)} {turns[-1]['content']}"

    responses = call_chat_model(
        messages, echo, ChatSettings("small", concurrency=4)
    ).collect()
    assert [row.reply for row in responses] == [
        f"small 6 {row.body_clean}" for row in responses
    ]


def test_retries_wait_for_configured_delay(messages):
    call_times = []

    def succeed_on_third_attempt(turns, settings):
        call_times.append(time.monotonic())
        return str(call_times[-1] - call_times[0]) if len(call_times) == 3 else None

    settings = ChatSettings(pause_seconds=0.2)
    row = call_chat_model(
        messages.filter("msg_no = 0"), succeed_on_third_attempt, settings
    ).first()
    assert row.tries == 3 and float(row.reply) >= 0.4


def test_batch_model_loads_once_per_worker_and_scores_are_independent_of_batch_size(
    workspace, messages, tmp_path
):
    def score_messages(batch_size):
        log_path = tmp_path / f"loads-{batch_size}.txt"

        def load_model():
            with open(log_path, "a") as file:
                file.write(f"{os.getpid()}\n")

            def model(texts):
                if len(texts) > batch_size:
                    raise MemoryError
                return [(6.5, len(text)) for text in texts]

            return model

        scored_df = score_with_plugin(
            workspace, messages, CORPUS_KEY, load_model, batch_size
        )
        assert set(Counter(log_path.read_text().split()).values()) == {1}
        return scored_df

    small_batch_df = score_messages(2)
    assert_same_rows(score_messages(50), small_batch_df)
    assert all(row.pred == (row.msg_no >= 10) for row in small_batch_df.collect())


def test_batch_model_must_return_two_logits_per_text(workspace, messages):
    def load_model():
        return lambda texts: [0.5] * len(texts)

    with pytest.raises(Exception, match="pairs of logits"):
        score_with_plugin(workspace, messages, CORPUS_KEY, load_model)


def test_rerun_returns_predictions_for_current_input_only(
    workspace, messages, tmp_path
):
    def classify(df, caller):
        predictions_df = classify_with_caller(
            workspace, df, CORPUS_KEY, caller, NO_DELAY_SETTINGS
        )
        return sorted((row.msg_no, row.reply) for row in predictions_df.collect())

    log_path = tmp_path / "second.txt"
    classify(messages, make_logging_caller(tmp_path / "first.txt"))
    subset_df = messages.filter("msg_no < 3").replace("note 1", "changed")
    assert classify(subset_df, make_logging_caller(log_path)) == list(
        enumerate(["legitimate"] * 3)
    )
    assert log_path.read_text() == "changed\n"
    echoed = classify(subset_df, lambda turns, settings: turns[-1]["content"])
    assert echoed == list(enumerate(["note 0", "changed", "note 2"]))


def count_prediction_parts(workspace):
    return len(workspace.table("predictions", "chat").current().manifest["parts"])


def test_fast_caller_processes_multiple_chunks_per_job(spark, workspace):
    large_df = spark.range(160_000).selectExpr("id AS msg_no", "'note' AS body_clean")
    settings = ChatSettings(examples=())
    result_df = classify_with_caller(
        workspace, large_df, CORPUS_KEY, lambda *_: "1", settings
    )
    assert (
        result_df.count()
        == result_df.filter("pred = 1").select("msg_no").distinct().count()
    )
    assert result_df.count() == 160_000 and 1 < count_prediction_parts(workspace) < 8


def test_slow_caller_results_are_committed_after_each_chunk(
    workspace, messages, monkeypatch
):
    monkeypatch.setattr("mailsift.jobs.classify.PORTION_SIZE", 15)
    monkeypatch.setattr("mailsift.jobs.classify.monotonic", count(step=45).__next__)
    result_df = classify_with_caller(workspace, messages, CORPUS_KEY, lambda *_: "1")
    assert result_df.count() == 60 and count_prediction_parts(workspace) == 4
