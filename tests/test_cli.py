"""Tests for the CLI and the README."""

import runpy
from pathlib import Path

import pytest

from starmart.cli import main
from starmart.plans.catalog import discover_jobs, get_reference_sql
from starmart.plans.reports.products import report_abc
from tests.support import assert_matches_sql


def test_list_command_prints_jobs(capsys):
    main(["list"])
    assert "load_warehouse" in capsys.readouterr().out


def test_model_command_prints_model_documentation(spark, awkward, capsys):
    main(["model", awkward])
    stdout = capsys.readouterr().out
    assert all(text in stdout for text in ("Net sales", "N:1, inactive", "hidden"))


def test_job_runs_on_restored_database(spark, awkward, tmp_path):
    backup_dir, restored_dir, output_dir = (
        str(tmp_path / name) for name in ("backup", "restored", "output")
    )
    main(["backup", awkward, backup_dir, "--name", "Nightly"])
    main(["verify", backup_dir])
    main(["restore", backup_dir, restored_dir])
    main(["run", "report_abc", restored_dir, "--output", output_dir])
    assert_matches_sql(
        spark.read.parquet(output_dir), get_reference_sql(report_abc), awkward
    )


def test_run_command_passes_arguments_to_job(spark, awkward, tmp_path):
    main(
        [
            "run",
            "report_matrix",
            awkward,
            "years=[2020]",
            "--output",
            str(tmp_path / "output"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "output")).columns[2:] == [
        "net_2020",
        "net_total",
    ]


def test_unknown_measure_prints_error_and_exits_nonzero(spark, awkward, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["query", awkward, "profit"])
    assert "no measure 'profit'" in capsys.readouterr().err


def test_readme_lists_every_job_and_example_runs(spark, awkward, tmp_path):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_jobs() if f"| `{name}` |" not in readme] == []
    example_path = tmp_path / "example.py"
    example_path.write_text(readme.split("```python")[1].split("```")[0])
    init_globals = {
        "spark": spark,
        "source_dir": awkward,
        "warehouse_dir": str(tmp_path / "warehouse"),
    }
    grand_total = (
        runpy.run_path(str(example_path), init_globals)["report"]
        .where("total_level = 2")
        .first()
    )
    (expected_freight,) = spark.sql(
        "SELECT sum(freight) FROM shipping.fact_orders"
    ).first()
    assert grand_total.freight == expected_freight
