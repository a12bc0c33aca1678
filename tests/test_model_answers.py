"""Test requests against a fake model. All prompts, responses and credentials are synthetic."""

from __future__ import annotations

import io
import json
import time
import urllib.error
import urllib.request
import uuid
from collections import Counter

import pytest
from pyspark.errors import PythonException

from dimwright.documents.answers import ResponseStore
from dimwright.documents.model_calls import http_model
from dimwright.documents.responses import unwrap_responses
from tests.support import assert_rows_equal, index_by_key, make_df_from_tuples


def make_recording_model(folder, statuses=None, dies_on=None):
    def call_model(prompt):
        if prompt == dies_on:
            raise RuntimeError("killed by the test")
        (folder / f"{prompt}.{uuid.uuid4().hex}.call").touch()
        return (statuses or {}).get(prompt, 200), json.dumps(prompt.upper())

    return call_model


def count_calls(folder) -> Counter:
    return Counter(path.name.split(".")[0] for path in folder.glob("*.call"))


def requests(spark, prompts):
    return make_df_from_tuples(spark, "file_id long, prompt string", enumerate(prompts))


def test_interrupted_job_resumes_without_duplicate_requests(spark, tmp_path):
    prompts = [f"p{i}" for i in range(10)]
    store = ResponseStore(spark, tmp_path / "answers")
    requests_df = requests(spark, prompts)
    with pytest.raises(PythonException, match="killed"):
        store.request(
            requests_df, make_recording_model(tmp_path, dies_on="p6"), concurrency=1
        )
    assert count_calls(tmp_path) and store.read().isEmpty()

    assert store.request(requests_df, make_recording_model(tmp_path)) == 10
    assert store.request(requests_df, make_recording_model(tmp_path)) == 0
    assert count_calls(tmp_path) == Counter(prompts)
    payloads_df = unwrap_responses(store.read()).select("file_id", "payload_text")
    assert_rows_equal(payloads_df, enumerate(map(str.upper, prompts)))


def test_failed_and_changed_requests_are_resent(spark, tmp_path):
    store = ResponseStore(spark, tmp_path / "answers")
    flaky_model = make_recording_model(tmp_path, {"busy": 503, "slow": None})
    store.request(requests(spark, ["fine", "busy", "slow", "old"]), flaky_model)
    store.request(
        requests(spark, ["fine", "busy", "slow", "new"]), make_recording_model(tmp_path)
    )
    assert count_calls(tmp_path) == {
        "fine": 1,
        "busy": 2,
        "slow": 2,
        "old": 1,
        "new": 1,
    }
    assert sorted(index_by_key(store.read(), "response_id")) == list(range(1, 8))


def test_calls_run_concurrently_and_receipts_are_deleted_after_publish(spark, tmp_path):
    def wait_for_concurrent_calls(prompt):
        (tmp_path / f"{prompt}.call").touch()
        deadline = time.monotonic() + 20
        while len(list(tmp_path.glob("*.call"))) < 4 and time.monotonic() < deadline:
            time.sleep(0.01)
        return 200, str(len(list(tmp_path.glob("*.call"))))

    store = ResponseStore(spark, tmp_path / "answers")
    store.request(requests(spark, "abcd"), wait_for_concurrent_calls, concurrency=4)
    assert_rows_equal(store.read().select("body"), [("4",)] * 4)
    assert not list((tmp_path / "answers" / "receipts").iterdir())


class FakeResponse(io.BytesIO):
    status = 200


@pytest.mark.parametrize(
    ("outcome", "answer"),
    [
        (FakeResponse("é".encode()), (200, "é")),
        (urllib.error.HTTPError("", 502, "", {}, io.BytesIO(b"down")), (502, "down")),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_model_returns_status_and_body_for_every_outcome(
    monkeypatch, outcome, answer
):
    def fake_urlopen(request, timeout):
        assert json.loads(request.data) == {"preset": 3, "prompt": "Hello"}
        assert (request.get_header("Authorization"), timeout) == ("made-up", 120)
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    model = http_model(
        "https://model.example",
        headers={"Authorization": "made-up"},
        fields={"preset": 3},
    )
    assert model("Hello") == answer
