"""The command line."""

import json

import pytest

from tallyhouse import cli
from tests.support import read_stored_rows

pytestmark = pytest.mark.usefixtures("spark")


def counting_model(prompt):
    # This reply is made up for the test.
    return "```sql\nSELECT count(*) AS regions FROM dim_region\n```"


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    shown = capsys.readouterr().out
    assert all(name in shown and job.__doc__ for name, job in cli.JOBS.items())


def test_options_reach_the_job_and_the_whole_result_is_saved(odd, tmp_path):
    cli.main(
        ["top_customers", odd, "--k", "25", "--save", str(tmp_path / "top.parquet")]
    )
    assert [row[0] for row in read_stored_rows(tmp_path, "top")] == list(range(1, 26))


def test_a_job_that_writes_needs_an_output_folder(odd, capsys):
    with pytest.raises(SystemExit):
        cli.main(["build_region", odd])
    assert "--output" in capsys.readouterr().err


def test_a_refusal_ends_the_command_with_its_message(odd):
    with pytest.raises(SystemExit, match="^tallyhouse: unknown customer 'No Body'$"):
        cli.main(["customer_total", odd, "--name", "No Body"])


def test_sql_takes_parameters_as_json(odd, capsys):
    text = "SELECT region_name FROM dim_region WHERE region_id = :id"
    cli.main(["run_sql", odd, "--text", text, "--parameters", '{"id": 5}'])
    assert "Unused" in capsys.readouterr().out


def test_a_model_is_named_by_module_and_function(odd, capsys):
    model = f"{__name__}:counting_model"
    cli.main(
        ["answer_question", odd, "--question", "How many regions?", "--model", model]
    )
    assert "regions" in capsys.readouterr().out
