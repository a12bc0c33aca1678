from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from dimwright import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_describes_every_job():
    help_text = " ".join(cli.build_parser().format_help().split())
    assert all(job.__doc__ and name in help_text for name, job in cli.jobs().items())


def test_job_accepts_options_and_saves_result(spark, small_dir, tmp_path):
    cli.main(
        [
            "lookup_by_active",
            small_dir,
            "--no-active",
            "--save",
            str(tmp_path / "result"),
        ]
    )
    expected_df = spark.read.parquet(f"{small_dir}/dim_customer.parquet").filter(
        "NOT is_active"
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == expected_df.count()
