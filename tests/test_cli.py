import pytest

from tests.comparing import read_csv_output
from tillwise import cli
from tillwise.plans import dashboard


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_jobs_with_descriptions_and_excludes_helpers(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = " ".join(capsys.readouterr().out.split())
    assert "stream_top_products Keep a top ten" in help_text
    assert "read_loaded" not in help_text


def test_passes_options_to_job_and_saves_result(spark, medium_dir, tmp_path):
    save_args = ["--save", str(tmp_path / "view"), "--format", "csv"]
    cli.main(
        [
            "dashboard_view",
            medium_dir,
            "--category",
            "Toys, Games",
            "--quarter",
            "2",
            *save_args,
        ]
    )
    expected = dashboard.slice_transactions(
        spark, medium_dir, "Toys, Games", "All", "2"
    ).count()
    (kpis,) = (
        row for row in read_csv_output(tmp_path / "view") if row["panel"] == "kpi"
    )
    assert int(kpis["orders"]) == expected > 0


def test_parses_numeric_and_date_options_and_prints_result(medium_dir, capsys):
    cli.main(
        [
            "forecast_category_revenue",
            medium_dir,
            "--start",
            "2023-07-01",
            "--days",
            "1",
        ]
    )
    stdout = capsys.readouterr().out
    assert "2023-07-01" in stdout
    assert "2023-07-02" not in stdout


def test_parameter_without_default_is_required(capsys):
    with pytest.raises(SystemExit):
        cli.main(["score_returns", "somewhere"])
    assert "required: --model-dir" in capsys.readouterr().err
