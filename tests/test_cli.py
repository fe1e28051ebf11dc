"""Tests for the command-line interface."""

import pytest

from learntrail.cli import discover_jobs, main
from learntrail.models.runs import load_run
from learntrail.sources.store import read_published, read_report


def test_help_lists_every_job_with_description(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and job.__doc__ for name, job in discover_jobs().items()
    )


def test_passes_options_to_job_and_publishes_result(spark, small_dir, tmp_path):
    options = ["--set", "count=1", "--set", "min_attempts=1"]
    main(
        [
            "hardest_questions_by_part",
            "--data",
            small_dir,
            *options,
            "--result",
            str(tmp_path),
        ]
    )
    assert [row.place for row in read_published(spark, str(tmp_path)).collect()] == [
        1
    ] * 7


def test_parses_inline_split_settings(spark, small_dir, tmp_path):
    main(
        [
            "holdout_split",
            "--data",
            small_dir,
            "--output",
            str(tmp_path),
            "--set",
            "split={seed=3, valid_size=20}",
        ]
    )
    assert 10 < read_report(spark, f"{tmp_path}/split_report")["valid_rows"] <= 20


def test_loads_run_settings_from_file(spark, small_dir, tmp_path):
    (tmp_path / "run.toml").write_text(
        'name = "short"\nmodel = "logistic"\nseed = 1\nwindow_size = 5'
    )
    main(
        [
            "train_and_evaluate",
            "--data",
            small_dir,
            "--output",
            str(tmp_path),
            "--settings",
            f"{tmp_path}/run.toml",
        ]
    )
    assert load_run(spark, f"{tmp_path}/short").model().window_size == 5


def test_rejects_unknown_option(small_dir, capsys):
    with pytest.raises(SystemExit):
        main(["question_stats", "--data", small_dir, "--set", "colour=blue"])
    assert "colour" in capsys.readouterr().err
