"""Tests for prompt rendering, model calls and diagnosis persistence."""

import io
import json
import time
import urllib.request
from itertools import cycle
from unittest.mock import Mock
from urllib.error import HTTPError

import pytest
from pyspark.sql.functions import lit

from gradeflow.analytics.advice import rule_based_advice
from gradeflow.clients import (
    API_KEY_ENV_VAR,
    MODEL_NAME,
    MODEL_URL,
    DigestModel,
    HostedModel,
    FlakyModel,
)
from gradeflow.operators.generation import (
    CallPolicy,
    TokenBucket,
    call_with_retries,
    generate_text,
)
from gradeflow.operators.rendering import build_prompts, render_tables
from gradeflow.operators.reports import performance_report
from gradeflow.plans.diagnosis import ModelUnavailableError, diagnose, diff_diagnoses
from gradeflow.queries.diagnoses import diagnosis_text
from gradeflow.schemas import ID, TEXT, build_schema
from gradeflow.session import settings
from tests.support import make_df, gradebook, values

UNAVAILABLE_ERROR = RuntimeError("503 unavailable")
NO_BACKOFF_POLICY = CallPolicy(wait_seconds=0, concurrency=1)

# The URL and API key are fake; the tests make no network requests.
MODEL = HostedModel("https://models.invalid/v1/chat/completions", "tutor")
FAKE_API_KEY = "made-up-key"


def make_prompts_df(spark, prompts):
    rows = [
        {"id_aluno": student_id, "prompt": text} for student_id, text in prompts.items()
    ]
    return make_df(spark, build_schema(id_aluno=ID, prompt=TEXT), rows)


def test_rendered_table_is_right_aligned_and_sorted_with_null_names_last(spark):
    sections = [
        {"grades": {"T1": -3}},
        {"disciplina": "Álgebra Linear", "grades": {"P1": 10}},
        {"cod_disc": "B", "disciplina": "x"},
        {"id_aluno": 2, "disciplina": "a name that only the other student has"},
    ]
    report_df = performance_report(
        gradebook(spark, sections, [("C", [1, 0, 0, 0, 0.1])])
    )
    assert dict(values(render_tables(report_df)))[1].split("\n") == [
        "cod_disc     disciplina meta_aprovacao nota_final_ponderada         status",
        "       B              x           6.00                 0.00 Faltam 6.0 pts",
        "       C Álgebra Linear           6.00                10.00       Aprovado",
        "       C                          6.00                -0.30 Faltam 6.3 pts",
    ]


def test_build_prompts_inserts_table_verbatim(spark):
    report_df = performance_report(
        gradebook(spark, [{"disciplina": "{table} {pass_mark} %s $1"}])
    )
    ((_, table),) = values(render_tables(report_df))
    prompts_df = build_prompts(report_df, template="Meta {pass_mark}: {table}!")
    assert values(prompts_df) == [(1, f"Meta 6.0: {table}!")]
    with pytest.raises(ValueError):
        build_prompts(report_df, template="no place for it")


@pytest.mark.parametrize(
    ("replies", "result"),
    [
        (["text"], ("text", 1, None)),
        ([UNAVAILABLE_ERROR, UNAVAILABLE_ERROR, "text"], ("text", 3, None)),
        ([UNAVAILABLE_ERROR] * 4, (None, 3, "503 unavailable")),
        (
            [UNAVAILABLE_ERROR, RuntimeError("429 quota"), "text"],
            (None, 2, "429 quota"),
        ),
        ([None], (None, 1, "the model returned no text")),
    ],
)
def test_retries_only_unavailable_errors_with_backoff(monkeypatch, replies, result):
    delays = []
    monkeypatch.setattr(
        "gradeflow.operators.generation.time", Mock(sleep=delays.append)
    )
    assert (
        call_with_retries(Mock(side_effect=replies), "prompt", CallPolicy()) == result
    )
    assert delays == [5] * (result[1] - 1)


def test_flaky_model_repeats_failures_for_each_duplicate_prompt(spark):
    prompts_df = make_prompts_df(spark, {n: str(n // 2) for n in range(200)})
    responses_df = generate_text(prompts_df, FlakyModel, NO_BACKOFF_POLICY)
    assert len(set(values(responses_df, "prompt", "attempts"))) == 100
    assert set(values(responses_df, "attempts", "error")) == {
        (1, None),
        (2, None),
        (3, None),
        (3, "503 unavailable"),
        (1, "429 quota"),
    }


def test_diagnose_fails_fast_without_client(spark, store):
    with pytest.raises(ValueError):
        diagnose(store, make_prompts_df(spark, {1: "a"}), None)
    assert store.unused_folders() == []


def test_diagnose_calls_model_only_for_new_changed_or_failed_prompts(
    spark, store, tmp_path
):
    call_log = tmp_path / "calls"

    def run_diagnosis(prompts, failing_prompts=""):
        def client(prompt):
            with call_log.open("a") as log_file:
                log_file.write(prompt)
            if prompt in failing_prompts:
                raise RuntimeError("503")
            return prompt.upper()

        call_log.write_text("")
        stored_df = diagnose(
            store, make_prompts_df(spark, prompts), lambda: client, NO_BACKOFF_POLICY
        )
        stored_df.collect()
        return stored_df, "".join(sorted(call_log.read_text()))

    prompts = {1: "a", 2: "b", 3: "c"}
    partial_df, calls = run_diagnosis(prompts, failing_prompts="b")
    assert calls == "abbbc"
    assert values(partial_df, "diagnosis", "error") == [
        ("A", None),
        ("C", None),
        (None, "503"),
    ]

    resumed_df, calls = run_diagnosis(prompts)
    assert calls == "b"
    assert values(resumed_df, "diagnosis", "run", "total_attempts")[:2] == [
        ("A", 1, 1),
        ("B", 2, 4),
    ]

    version = store.snapshot().version
    assert run_diagnosis(prompts)[1] == ""
    assert store.snapshot().version == version

    refreshed_df, calls = run_diagnosis({1: "a", 2: "x", 4: "y"})
    assert calls == "xy"
    assert values(diff_diagnoses(resumed_df, refreshed_df)) == [
        (1, "kept", "A", 0),
        (2, "changed", "X", 1),
        (3, "removed", None, 0),
        (4, "new", "Y", 1),
    ]


def test_interrupted_run_preserves_committed_batches(spark, store, monkeypatch):
    prompts_df = make_prompts_df(spark, {n: str(n) for n in range(30)})
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(
            store, "draft", Mock(side_effect=[store.draft(), InterruptedError])
        )
        diagnose(store, prompts_df, DigestModel, CallPolicy(instalments=3))
    saved_count = store.read("diagnoses").count()
    assert 0 < saved_count < 30

    resumed_df = diagnose(store, prompts_df, DigestModel, CallPolicy(instalments=2))
    assert values(resumed_df, "id_aluno") == [(n,) for n in range(30)]
    assert values(resumed_df.groupBy("run").count()) == [
        (1, saved_count),
        (2, 30 - saved_count),
    ]


def test_hosted_model_sends_prompt_and_retries_on_503(monkeypatch):
    response = io.BytesIO(b'{"choices": [{"message": {"content": "Study."}}]}')
    mock_urlopen = Mock(
        side_effect=[
            HTTPError(MODEL.url, 503, "Service Unavailable", {}, None),
            response,
        ]
    )
    monkeypatch.setattr(urllib.request, "urlopen", mock_urlopen)
    monkeypatch.setenv(API_KEY_ENV_VAR, FAKE_API_KEY)
    assert call_with_retries(MODEL.connect(), "Olá", NO_BACKOFF_POLICY) == (
        "Study.",
        2,
        None,
    )
    (request,) = mock_urlopen.call_args.args
    assert request.get_header("Authorization") == f"Bearer {FAKE_API_KEY}"
    assert json.loads(request.data) == {
        "model": "tutor",
        "messages": [{"role": "user", "content": "Olá"}],
    }


def test_hosted_model_sends_idempotency_key(monkeypatch):
    mock_urlopen = Mock(
        return_value=io.BytesIO(b'{"choices": [{"message": {"content": "Study."}}]}')
    )
    monkeypatch.setattr(urllib.request, "urlopen", mock_urlopen)
    monkeypatch.setenv(API_KEY_ENV_VAR, FAKE_API_KEY)
    MODEL("Olá", idempotency_key="once")
    assert mock_urlopen.call_args.args[0].get_header("Idempotency-key") == "once"


def test_hosted_model_requires_config_and_api_key(spark, monkeypatch):
    monkeypatch.delenv(API_KEY_ENV_VAR, raising=False)
    assert HostedModel.configured(spark) is None
    with settings(spark, {MODEL_URL: MODEL.url, MODEL_NAME: MODEL.name}):
        assert HostedModel.configured(spark) == MODEL
    with pytest.raises(RuntimeError, match=API_KEY_ENV_VAR):
        MODEL.connect()


def test_rule_based_advice_includes_overview_risks_and_action_plan(spark):
    sections = [
        {"disciplina": "Done", "grades": {"P1": 9, "P2": 9}},
        {"disciplina": "Open", "grades": {"P1": 5}},
        {"disciplina": "Lost", "grades": {"P1": 1}},
        {"id_aluno": 2, "grades": {"SUB1": 8}},
    ]
    advice = dict(
        values(rule_based_advice(gradebook(spark, sections, [("C", [0.5, 0.5])])))
    )
    assert advice[1].split("\n") == [
        "Overview",
        "1 of 3 courses reach the pass mark. The mean score is 4.00.",
        "",
        "Risk analysis",
        "- C Lost: 0.50 so far, 5.50 short of the pass mark.",
        "- C Open: 2.50 so far, 3.50 short of the pass mark.",
        "",
        "Action plan",
        "- C Lost: what is pending cannot suffice; ask for help.",
        "- C Open: average 7.00 in what is pending.",
    ]
    assert "No course is at risk." in advice[2]


def test_diagnosis_text_falls_back_to_rules_without_hosted_model(
    spark, awkward_dir, caplog
):
    rows = diagnosis_text(spark, awkward_dir).collect()
    assert {(row.written_by, row.diagnosis[:8]) for row in rows} == {
        ("rules", "Overview")
    }
    assert MODEL_URL in caplog.text


def test_diagnosis_text_uses_model_and_reuses_stored_responses(
    spark, awkward_dir, tmp_path
):
    call_log = tmp_path / "calls"

    def client(prompt):
        with call_log.open("a") as log_file:
            log_file.write(".")
        return f"Advice on {len(prompt)} characters"

    first_run, second_run = (
        values(
            diagnosis_text(
                spark, awkward_dir, lambda: client, str(tmp_path / "answers")
            )
        )
        for _ in range(2)
    )
    assert first_run == second_run
    assert {(text[:9], *rest) for _, text, *rest in first_run} == {
        ("Advice on", "model", None)
    }
    assert len(call_log.read_text()) == len(first_run)


def test_responses_are_committed_in_batches_of_bounded_size(spark, store):
    prompts_df = make_prompts_df(spark, {n: str(n) for n in range(30)})
    assert (
        diagnose(store, prompts_df, DigestModel, CallPolicy(instalment_size=15)).count()
        == 30
    )
    assert store.snapshot().version == 2


def test_each_prompt_is_scanned_once_across_batches(spark, store, monkeypatch):
    scanned_row_counts = []

    def generate_with_scan_metrics(batch_df, *_):
        batch_df.collect()
        scan = batch_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        scanned_row_counts.append(scan.metrics().apply("numOutputRows").value())
        return batch_df.withColumns(
            dict.fromkeys(["diagnosis", "attempts", "error"], lit(1))
        )

    monkeypatch.setattr(
        "gradeflow.plans.diagnosis.generate_text", generate_with_scan_metrics
    )
    prompts_df = make_prompts_df(spark, {n: str(n) for n in range(400)})
    assert (
        diagnose(store, prompts_df, DigestModel, CallPolicy(instalment_size=20)).count()
        == 400
    )
    assert (len(scanned_row_counts), sum(scanned_row_counts)) == (20, 400)


def test_interrupted_refresh_preserves_old_diagnoses_and_resumes_without_duplicate_calls(
    spark, store, monkeypatch
):
    old_df, new_df = (
        make_prompts_df(spark, {n: f"{prefix} {n}" for n in range(30)})
        for prefix in ("old", "new")
    )
    before = values(diagnose(store, old_df, DigestModel, NO_BACKOFF_POLICY))
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(
            store, "draft", Mock(side_effect=[store.draft(), InterruptedError])
        )
        diagnose(store, new_df, DigestModel, CallPolicy(instalments=3))
    assert values(store.read("diagnoses")) == before
    saved_count = store.read("diagnoses_pending").count()

    resumed_df = diagnose(store, new_df, DigestModel, NO_BACKOFF_POLICY)
    assert values(resumed_df, "id_aluno", "prompt") == values(new_df)
    assert values(resumed_df.groupBy("run").count()) == [
        (2, saved_count),
        (3, 30 - saved_count),
    ]
    assert store.read("diagnoses_pending").isEmpty()


@pytest.mark.parametrize("burst", [1, 6])
def test_token_bucket_enforces_global_rate_without_task_coordination(
    monkeypatch, burst
):
    def simulate_call_times(task_index):
        clock = [1000.0]
        mock_time = Mock(
            time=lambda: clock[-1], sleep=lambda delay: clock.append(clock[-1] + delay)
        )
        monkeypatch.setattr("gradeflow.operators.generation.time", mock_time)
        bucket = TokenBucket(rate=4, burst=burst, task=task_index, tasks=3)
        mock_time.sleep(100)
        for _ in range(5):
            bucket.take()
        return clock[2:]

    offsets = sorted(
        ts - 1100 for task_index in range(3) for ts in simulate_call_times(task_index)
    )
    assert offsets == [0] * burst + [i / 4 for i in range(1, 16 - burst)]


def test_rate_limit_applies_across_tasks_and_retries(spark):
    def create_client():
        failed_at = {}

        def client(prompt):
            if prompt not in failed_at:
                failed_at[prompt] = time.time()
                raise RuntimeError("503")
            return f"{failed_at[prompt]} {time.time()}"

        return client

    prompts_df = make_prompts_df(spark, {n: str(n) for n in range(24)})
    start_time = time.time()
    responses_df = generate_text(
        prompts_df, create_client, CallPolicy(wait_seconds=0, calls_per_second=16)
    )
    call_times = sorted(
        float(ts)
        for (text,) in values(responses_df, "diagnosis")
        for ts in text.split()
    )
    assert all(ts - start_time >= i / 16 for i, ts in enumerate(call_times))
    # Allow for scheduling jitter: a thread that wakes late narrows the gap to later calls.
    assert (
        min(
            later_ts - ts
            for ts, later_ts in zip(call_times, call_times[16:], strict=False)
        )
        > 0.7
    )


def test_idempotency_keys_are_stable_on_recompute_and_unique_per_row_and_job(spark):
    def create_client():
        return lambda prompt, idempotency_key: idempotency_key

    prompts_df = make_prompts_df(spark, {1: "same", 2: "same", 3: "other"})
    responses_df = generate_text(prompts_df, create_client, NO_BACKOFF_POLICY)
    keys = values(responses_df, "id_aluno", "diagnosis")
    assert values(responses_df, "id_aluno", "diagnosis") == keys
    other_job_keys = values(
        generate_text(prompts_df, create_client, NO_BACKOFF_POLICY, "another job"),
        "diagnosis",
    )
    assert len({key for *_, key in keys + other_job_keys}) == 6


def test_quota_prioritizes_by_urgency_and_preserves_other_diagnoses(spark, store):
    diagnose(
        store,
        make_prompts_df(spark, dict.fromkeys(range(6), "old")),
        DigestModel,
        NO_BACKOFF_POLICY,
    )
    urgency_df = spark.sql(
        "VALUES (2, 1), (3, 7), (3, 0), (4, 1), (5, NULL) AS t(id_aluno, urgency)"
    )
    prompts_df = make_prompts_df(spark, dict.fromkeys(range(1, 6), "new"))
    policy = CallPolicy(quota=2, instalments=2, concurrency=1)
    stored_df = diagnose(store, prompts_df, DigestModel, policy, urgency=urgency_df)
    expected = {1: "old", 2: "new", 3: "new", 4: "old", 5: "old"}
    assert dict(values(stored_df, "id_aluno", "prompt")) == expected


def test_permanently_failing_prompts_do_not_exhaust_quota_of_later_runs(spark, store):
    prompts_df = make_prompts_df(spark, {1: "refused", 2: "fine"})
    policy = CallPolicy(quota=1, concurrency=1)
    for _ in range(2):
        stored_df = diagnose(store, prompts_df, lambda: {"fine": "answer"}.get, policy)
    assert values(stored_df, "id_aluno", "diagnosis", "run") == [
        (1, None, 1),
        (2, "answer", 2),
    ]


def test_run_aborts_on_outage_and_next_run_resumes(spark, store, tmp_path):
    call_log = tmp_path / "calls"

    def client(prompt):
        with call_log.open("a") as log_file:
            log_file.write(".")
        if len(call_log.read_text()) > 12:
            raise RuntimeError("503")
        return prompt

    prompts_df = make_prompts_df(spark, {n: str(n) for n in range(30)})
    policy = CallPolicy(wait_seconds=0, concurrency=1, instalments=3, give_up_after=2)
    with pytest.raises(ModelUnavailableError):
        diagnose(store, prompts_df, lambda: client, policy)
    stored_df = store.read("diagnoses")
    assert len(call_log.read_text()) == 12 + 2 * policy.attempts
    assert values(stored_df.groupBy("error").count()) == [("503", 2), (None, 12)]
    assert values(stored_df.dropna(subset="diagnosis"), "id_aluno")[:10] == [
        (n,) for n in range(10)
    ]

    resumed_df = diagnose(store, prompts_df, DigestModel, NO_BACKOFF_POLICY)
    assert values(resumed_df.groupBy("run", "error").count()) == [
        (1, None, 12),
        (2, None, 18),
    ]


def test_outage_is_detected_when_no_single_task_reaches_failure_threshold(spark, store):
    prompts_df = make_prompts_df(spark, {n: str(n) for n in range(8)})
    policy = CallPolicy(threads=1, concurrency=4, instalments=2, give_up_after=4)
    with pytest.raises(ModelUnavailableError):
        diagnose(store, prompts_df, lambda: {}.get, policy)
    assert values(store.read("diagnoses"), "id_aluno", "attempts") == [
        (n, 1) for n in range(4)
    ]


def test_non_consecutive_failures_do_not_trip_circuit_breaker(spark):
    def create_client():
        responses = cycle([None, None, "answer"])
        return lambda prompt: next(responses)

    prompts_df = make_prompts_df(spark, {n: str(n) for n in range(30)})
    responses_df = generate_text(
        prompts_df, create_client, CallPolicy(concurrency=1, give_up_after=3)
    )
    assert values(responses_df.groupBy("attempts").count()) == [(1, 30)]
