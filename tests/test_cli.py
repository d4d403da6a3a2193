"""Test the CLI, from file ingestion to the final profile."""

import json
from datetime import date

import pytest

from speedmend import cli
from speedmend.queries import jobs_sql, loading_sql, stages_sql, streams_sql
from speedmend.settings import FlaggingRules, Settings
from speedmend.sources.schemas import OBSERVATIONS
from speedmend.sources.tables import Tables
from tests.frames import make_df, to_epoch_minute, collect_sorted
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize(
    ("command", "sql"),
    [
        pytest.param("query variability_screen", stages_sql.VARIABLE_SLOTS, id="query"),
        pytest.param(
            "publish --folder {work}/state", jobs_sql.FINAL_PROFILES, id="publish"
        ),
        pytest.param(
            "merge --folder {work}/state --release next",
            loading_sql.MERGED_SEGMENTS,
            id="merge",
        ),
        pytest.param(
            "stream slowdowns --folder {work}/state --inbox {work}/inbox",
            streams_sql.SLOWDOWN_EPISODES,
            id="stream",
        ),
    ],
)
def test_command_output_matches_reference_sql(
    spark, odd_folder, tmp_path, command, sql
):
    Tables(spark, odd_folder).stored("speed_observations").write.parquet(
        f"{tmp_path}/inbox"
    )
    cli.main(
        [
            *command.format(work=tmp_path).split(),
            "--tables",
            odd_folder,
            "--output",
            f"{tmp_path}/result",
        ]
    )
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/result"), sql, odd_folder)


def test_parses_speed_bands_and_road_classes_from_json():
    config = json.loads(
        '{"slow_road_trims": [[30, 1.75]], "road_classes": [[null, {"rules": {"noisy_sd": 8}}]]}'
    )
    expected = Settings(
        slow_road_trims=((30, 1.75),),
        road_classes=((None, Settings(rules=FlaggingRules(noisy_sd=8))),),
    )
    assert Settings.from_dict(config) == expected


def test_ingested_observations_can_be_accumulated(spark, odd_folder, tmp_path):
    observations = [
        (1, 103, to_epoch_minute("2024-01-02 12:00"), kph, date(2024, 1, 3))
        for kph in (50, 50, -1)
    ]
    make_df(OBSERVATIONS, observations).write.parquet(f"{tmp_path}/delivered")
    cli.main(["land", f"--delivered={tmp_path}/delivered", f"--folder={tmp_path}"])
    dimension_tables = ("road_segments", "process_groups", "holidays")
    path_args = [
        f"--{name.replace('_', '-')}={Tables(spark, odd_folder).location(name)}"
        for name in dimension_tables
    ]
    path_args += [f"--profiles={tmp_path}", f"--observations={tmp_path}/observations"]
    cli.main(
        [
            "accumulate",
            *path_args,
            f"--folder={tmp_path}/state",
            f"--output={tmp_path}/sums",
            "--months=2024-01",
        ]
    )
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/sums"), "segid", "binid", "cnts"
    ) == [(103, 240, 2)]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("summarize --scratch s --profiles p", "all five locations"),
        ("summarize --scratch s --tables t --holidays h", "all five locations"),
        ("correct --scratch s --tilegroups 9-1", "--tilegroups"),
        ("--conf spark.master correct --scratch s", "KEY=VALUE"),
        ("correct --scratch nowhere", "nowhere/source_corrections does not exist"),
        ("query nothing --tables t", "invalid choice"),
    ],
)
def test_invalid_arguments_fail_fast(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        cli.main(arguments.split())
    assert complaint in capsys.readouterr().err.splitlines()[-1]
