from dataclasses import replace
from datetime import date
from functools import wraps

import pytest

from bounceback import cli
from bounceback.clinical.spec import CARDIAC_STUDY
from bounceback.models.spec import DEFAULT_MODELS


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert "input output" in " ".join(capsys.readouterr().out.split())


@pytest.mark.parametrize(
    ("job", "options", "rounds"),
    [
        ("score", [], 100),
        ("score-at-discharge", [], 40),
        ("score-at-discharge", ["--rounds", "9"], 9),
    ],
)
def test_cli_options_are_passed_to_job_as_settings(
    spark, monkeypatch, job, options, rounds
):
    captured_args = {}

    @wraps(cli.JOBS[job])
    def fake_job(session, source, output, **settings):
        captured_args.update(settings, paths=(source, output))
        return session.range(1)

    monkeypatch.setitem(cli.JOBS, job, fake_job)
    cohort_args = [
        "--adult-age",
        "65",
        "--excluded-services",
        "",
        "--excluded-dispositions",
        "Expired, Court",
    ]
    cli.main(
        [
            job,
            "in",
            "out",
            "--as-of",
            "2019-03-01",
            "--history-days",
            "90",
            "--seed",
            "7",
            *cohort_args,
            *options,
        ]
    )
    exclusions = {
        "excluded_services": (),
        "excluded_dispositions": ("Expired", "Court"),
    }
    assert captured_args == {
        "paths": ("in", "out"),
        "study_spec": replace(
            CARDIAC_STUDY,
            as_of=date(2019, 3, 1),
            adult_age=65,
            history_days=90,
            **exclusions
        ),
        "spec": replace(DEFAULT_MODELS, seed=7, rounds=rounds),
    }


@pytest.mark.parametrize("job", cli.JOBS)
def test_missing_input_exits_with_clear_error(spark, tmp_path, job):
    with pytest.raises(SystemExit, match="no input at"):
        cli.main([job, str(tmp_path / "absent"), str(tmp_path / "out")])
