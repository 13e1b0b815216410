"""Tests for the command-line interface and its configuration file."""

import re
from datetime import date
from pathlib import Path

import pytest

from mixfacts import Rules, read_published
from mixfacts.cli import main
from mixfacts.config import Config
from mixfacts.errors import ConfigurationError
from mixfacts.jobs import JOBS
from mixfacts.sources.schemas import SCHEMAS
from mixfacts.streaming.jobs import STREAMS
from tests.compare import collect_sorted_rows
from tests.tables import write_inputs

INPUTS = {
    "sell_out": [{"volume": 4}],
    "rx_funnel": [{"channel": "nbrx_funnel"}],
    "field_activity": [{"day": date(2021, 6, 1)}],
    "hcp_map": [{}],
}


@pytest.fixture
def folders(spark, tmp_path):
    return [
        "--input",
        write_inputs(tmp_path / "in", INPUTS),
        "--output",
        str(tmp_path / "out"),
    ]


def test_example_config_covers_all_input_tables():
    config = Config.from_file(Path(__file__).parents[1] / "examples" / "job.toml")
    configured_tables = {
        delivery.table
        for location in config.locations
        for delivery in location.deliveries()
    }
    assert configured_tables == set(SCHEMAS)


@pytest.mark.parametrize(
    "text",
    [
        "",
        "output = ",
        "output = 'x'\noutput_format = 'xlsx'",
        "output = 'x'\n[rules]\ngate_year = 2020",
        "output = 'x'\n[[locations]]\nfolder = 'y'",
    ],
)
def test_rejects_invalid_config(tmp_path, text):
    (tmp_path / "job.toml").write_text(text)
    with pytest.raises(ConfigurationError):
        Config.from_file(tmp_path / "job.toml")


@pytest.mark.parametrize(
    "settings",
    [
        {"week_anchor": "Saturday"},
        {"refreshed_semester": "2022-H2"},
        {"calibration_end": date(2020, 1, 1)},
        {"panel_end": date(2020, 1, 2)},
        {"split_divisor": 0},
        {"split_units": "clicks"},
        {"gate_years": 2020},
    ],
)
def test_rejects_invalid_rules(settings):
    with pytest.raises(ConfigurationError):
        Rules(**settings)


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_docs_match_registered_jobs_and_streams():
    markdown = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert set(re.findall(r"^\| `(\w+)`", markdown, re.MULTILINE)) == {*JOBS, *STREAMS}


def test_publish_uses_config_file(spark, tmp_path):
    input_dir = write_inputs(tmp_path / "in", INPUTS)
    output_dir = str(tmp_path / "out")
    config_text = f"""
        output = '{output_dir}'
        output_format = 'orc'
        database = 'default'
        locations = [{{path = '{input_dir}', tables = ['sell_out', 'rx_funnel', 'hcp_map']}}]
        rules = {{total_channel = 'all'}}
    """
    (tmp_path / "job.toml").write_text(config_text)
    assert (
        main(["publish", "--table", "sell_out_own", "--config", f"{tmp_path}/job.toml"])
        == 0
    )
    published_df = read_published(spark, output_dir, "sell_out_own")
    assert ("all", 4) in collect_sorted_rows(published_df, "channel_code", "volume")
    assert all(path.endswith(".orc") for path in published_df.inputFiles())
    assert collect_sorted_rows(
        spark.table("default.sell_out_own")
    ) == collect_sorted_rows(published_df)


def test_run_writes_each_job_result_and_forwards_options(spark, folders):
    jobs = ["calibration_factor", "last_touch_attribution"]
    assert main(["run", *jobs, "--option", "lookback_days=30", *folders]) == 0
    factor_df, attribution_df = (
        read_published(spark, folders[-1], f"results/{job}") for job in jobs
    )
    assert collect_sorted_rows(factor_df, "factor") == [(0.25,)]
    assert collect_sorted_rows(attribution_df, "touchpoint") == [(None,)]


def test_stream_processes_available_data_and_stops(spark, folders):
    assert main(["stream", "calibration_drift", "--max-files", "1", *folders]) == 0
    drift_df = read_published(spark, folders[-1], "streams/calibration_drift")
    assert collect_sorted_rows(drift_df, "factor") == [(0.25,)]


def test_invalid_arguments_log_error_and_return_nonzero_exit_code(folders, caplog):
    assert main(["run", "calibration_factor", "--option", "weeks=3", *folders]) == 1
    assert "weeks" in caplog.text
    assert main(["publish", *folders[:2]]) == 1
