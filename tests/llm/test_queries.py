"""End-to-end tests of the corpus jobs on empty input tables and through the CLI."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tillwise import cli
from tillwise.llm import queries


@pytest.fixture(scope="module")
def no_rows_dir(medium_dir, tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("no_rows")
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        schema = pq.ParquetDataset(Path(medium_dir, f"{name}.parquet")).schema
        pq.write_table(schema.empty_table(), directory / f"{name}.parquet")
    return str(directory)


@pytest.mark.parametrize(
    "job", [*cli.discover_jobs([queries]).values(), corpus_pipeline.run]
)
def test_empty_input_returns_empty_result(spark, no_rows_dir, job):
    assert job(spark, no_rows_dir).collect() == []


def test_job_runs_from_cli(spark, medium_dir, monkeypatch, tmp_path):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        ["nearest_embeddings", medium_dir, "--k", "2", "--save", f"{tmp_path}/out"],
        [queries],
    )
    assert set(pq.read_table(tmp_path / "out")["rank"].to_pylist()) == {1, 2}
