import logging

import pytest

from tastevote import cli
from tastevote.operators.splits import UserHoldout
from tastevote.plans.catalog import jobs
from tastevote.sources.models import load_model
from tastevote.streaming.runner import TriggerSettings


@pytest.fixture
def run(spark, monkeypatch, caplog):
    monkeypatch.setattr(cli, "create_session", lambda name, conf: spark)
    caplog.set_level(logging.INFO, "tastevote")
    return lambda *args: cli.main([str(arg) for arg in args])


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for args in ([], *([name] for name in jobs())):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*args, "--help"])
    assert "--output-dir" in capsys.readouterr().out


def test_settings_objects_and_lists_are_parsed():
    parse = cli.build_parser().parse_args
    holdouts = parse(
        ["write_user_holdouts", "data", "--holdouts", "name=uc,start=3,stop=4,limit=-1"]
    ).holdouts
    assert holdouts == [UserHoldout("uc", 3, 4, -1)]
    assert parse(["smoothing_sweep", "data", "--alphas", "1", "0.5"]).alphas == [
        1.0,
        0.5,
    ]
    trigger = parse(
        [
            "stream_latest_ratings",
            "data",
            "--pace",
            "files_per_batch=2,interval=1 minute",
        ]
    ).pace
    assert trigger == TriggerSettings(2, "1 minute")


@pytest.mark.parametrize(
    ("settings", "message"),
    [("sead=1", "unknown sead"), ("smoothing=0", "must be positive")],
)
def test_invalid_settings_print_error_message(capsys, settings, message):
    with pytest.raises(SystemExit, match="2"):
        cli.build_parser().parse_args(["train_model", "data", "--settings", settings])
    assert message in capsys.readouterr().err


def test_train_then_serve(spark, run, awkward_dir, tmp_path, capsys, caplog):
    requests = f"{awkward_dir}/login_requests.parquet"
    assert run("serve_logins", tmp_path, requests) == 1
    assert "No model has been saved" in caplog.text
    assert run("train_model", tmp_path / "nowhere") == 1
    assert "nowhere/ratings.parquet" in caplog.text

    assert (
        run(
            "train_model",
            awkward_dir,
            "--model-dir",
            tmp_path,
            "--settings",
            "seed=1,smoothing=0.5",
        )
        == 0
    )
    assert load_model(spark, str(tmp_path)).settings.smoothing == 0.5
    assert run("serve_logins", tmp_path, requests, "--length", "2") == 0
    assert "confidence" in capsys.readouterr().out
    assert "accuracy 0." in caplog.text and "Refused logins: malformed" in caplog.text


def test_published_tables_can_be_listed_and_exported(
    spark, run, awkward_dir, tmp_path, capsys
):
    assert (
        run("load_users", awkward_dir, "--output-dir", tmp_path / "out", "--show", "0")
        == 0
    )
    assert run("show_published", tmp_path / "out") == 0
    assert "rejected" in capsys.readouterr().out
    assert (
        run(
            "show_published",
            tmp_path / "out",
            "--table",
            "rejected",
            "--save-result",
            tmp_path / "copy",
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "copy")).count() == 2
