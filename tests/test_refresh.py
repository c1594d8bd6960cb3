"""End-to-end refresh tests: settings, outputs, and state after failures and interruptions."""

import csv
import json
import logging
from dataclasses import replace
from pathlib import Path

import pytest

from tallystar.cli import main
from tallystar.session import FACT_WRITE_SETTINGS, temporary_default_settings
from tallystar.sources.schemas import SALES
from tests.tables import customer, product, sale, values, write_inputs


def write_source(folder: Path, name: str, rows: list[dict]) -> None:
    folder.mkdir(exist_ok=True)
    with open(folder / f"{name}.csv", "w", newline="") as file:
        writer = csv.DictWriter(file, rows[0])
        writer.writeheader()
        writer.writerows(rows)


def read_export(path: Path) -> list[dict]:
    parts = [part.read_text().splitlines() for part in sorted(path.glob("*.csv"))]
    return [row for lines in parts for row in csv.DictReader(lines)]


def snapshot_files(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def raise_keyboard_interrupt(_output_name: str) -> None:
    raise KeyboardInterrupt


def test_user_settings_override_job_defaults(spark):
    session = spark.newSession()
    size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    threshold_key = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
    session.conf.set(size_key, "256m")
    with temporary_default_settings(session, FACT_WRITE_SETTINGS):
        assert (session.conf.get(size_key), session.conf.get(threshold_key)) == (
            "256m",
            "8m",
        )
    assert session.conf.get(threshold_key) == "64m"


def test_cli_list_run_and_refresh_commands(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr("tallystar.cli.build_session", lambda settings: spark)
    data_dir = write_inputs(tmp_path, raw_sales=[sale()], raw_products=[product()])
    assert main(["list"]) == 0
    assert "stock_cover" in capsys.readouterr().out
    command = ["run", "stock_cover", "--data", data_dir, "--output", data_dir]
    for extra_args, status in (([], "idle"), (["--set", "as_of=2025-04-01"], "ok")):
        assert main(command + extra_args) == 0
        assert values(spark.read.parquet(f"{data_dir}/stock_cover"), "status") == [
            (status,)
        ]
    with pytest.raises(SystemExit, match="lets you set: as_of"):
        main([*command, "--set", "cutoff=2025-04-01"])
    assert main(["refresh", "--config", str(tmp_path / "absent.toml")]) == 1
