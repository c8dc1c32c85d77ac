from __future__ import annotations

import json

import pytest

from newsflow import cli, plans
from newsflow.operators.cleaning import LengthCap
from newsflow.operators.market import MarketWindow
from tests.support import assert_same_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_cli_flags_override_settings_file(spark, tiny_dir, out_dir, tmp_path):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(json.dumps({"cap": {"max_length": 10, "field": "title"}}))
    options = ["--settings", str(settings_path), "--set", "cap.max_length=60"]
    cli.main(["dataset_catalog", "--data", tiny_dir, "--out", out_dir, *options])
    expected_df = plans.dataset_catalog(spark, tiny_dir, cap=LengthCap(60, "title"))
    assert_same_rows(spark.read.parquet(f"{out_dir}/dataset_catalog"), expected_df)


def test_job_with_custom_output_writes_to_out_dir(spark, tiny_dir, out_dir, capsys):
    cli.main(
        [
            "label_news",
            "--data",
            tiny_dir,
            "--out",
            out_dir,
            "--set",
            "tickers=ZUVIQ",
            "--show",
            "1",
        ]
    )
    assert spark.read.parquet(f"{out_dir}/labelled").select(
        "ticker"
    ).distinct().collect() == [("ZUVIQ",)]
    assert "market_change" in capsys.readouterr().out


def test_nested_option_override_preserves_other_defaults():
    assert cli.build_job_kwargs(plans.label_news, {"window.horizon_days": 10})[
        "window"
    ] == MarketWindow(30, 10)


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["label_news", "--set", "horizon=3"], "has no option"),
        (["label_news", "--set", "window.horizon=3"], "horizon"),
        (["label_news", "--set", "window.horizon_days=0"], "at least one day"),
        (["embed_with_checkpoint"], "needs a value for: checkpoint"),
    ],
)
def test_invalid_options_are_reported_before_job_runs(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        cli.main([*arguments, "--data", "absent", "--out", "absent"])
    assert complaint in capsys.readouterr().err
