"""Test the corpus jobs under cluster conditions: CLI invocation, no Python on executors, and executor loss."""

import re

import pytest

from learntrail.cli import main
from learntrail.llm import decontamination, jobs, url_filter
from learntrail.session import materialize
from learntrail.sources.store import read_published
from tests.test_lost_executors import simulate_executor_loss, get_shuffle_ids


def test_cli_publishes_result(spark, small_dir, tmp_path):
    main(
        [
            "top_k_search",
            "--data",
            small_dir,
            "--set",
            "k=2",
            "--result",
            str(tmp_path),
        ],
        modules=[jobs],
    )
    assert {row.rank for row in read_published(spark, str(tmp_path)).collect()} == {
        1,
        2,
    }


@pytest.mark.parametrize(
    ("job", "module"),
    [(jobs.decontamination, decontamination), (jobs.url_filter, url_filter)],
)
def test_no_step_runs_python_on_executors(
    spark, small_dir, monkeypatch, capsys, job, module
):
    monkeypatch.setattr(
        module, "materialize", lambda df: df.explain() or materialize(df)
    )
    job(spark, small_dir).explain()
    assert not re.search(
        "Python|Arrow|Pandas|CartesianProduct|NestedLoop", capsys.readouterr().out
    )


@pytest.mark.parametrize("job", [jobs.line_dedup, jobs.top_k_search])
@pytest.mark.usefixtures("no_broadcasts")
def test_result_is_unchanged_after_executor_loss(spark, small_dir, job):
    existing_shuffle_ids = get_shuffle_ids(spark)
    result = job(spark, small_dir)
    expected = sorted(result.collect())
    simulate_executor_loss(spark, get_shuffle_ids(spark) - existing_shuffle_ids)
    assert expected and sorted(result.collect()) == expected
