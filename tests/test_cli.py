"""End-to-end CLI tests covering scheduled jobs and analyst queries."""

from __future__ import annotations

import json
import re
import shlex
from pathlib import Path

import pytest

from hirestrata import cli
from hirestrata.commands import GROUPS, QUERIES
from hirestrata.plans import reclassify
from hirestrata.schemas import TITLE_RULES_SCHEMA, TRACKED_COMPANIES_SCHEMA
from hirestrata.sources.inputs import read_csv_list
from tests.compare import assert_same_rows
from tests.rows import entry, make_posting, postings


@pytest.fixture
def hirestrata(spark, monkeypatch, capsys):
    """Run a CLI command in the test Spark session and return its stdout with all whitespace removed."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run(command_line):
        cli.main(shlex.split(command_line))
        return "".join(capsys.readouterr().out.split())

    return run


@pytest.fixture
def in_lake(lake):
    return f"--lake {lake.root} --lake-name {lake.name}"


def test_every_command_prints_help(capsys):
    parser = cli.build_parser()
    for group, (_, commands) in GROUPS.items():
        for name in commands:
            with pytest.raises(SystemExit, match="0"):
                parser.parse_args([group, name, "--help"])
            assert f"hirestrata {group} {name}" in capsys.readouterr().out


def test_docs_list_every_query():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert set(re.findall(r"^\| `(\w+)` \|.*\|.*\|$", query_docs, re.MULTILINE)) == set(
        QUERIES
    )


def test_end_to_end_from_api_fetch_to_report(
    hirestrata, in_lake, tmp_path, monkeypatch
):
    (tmp_path / "Acme, Inc-1.json").write_text(
        json.dumps({"results": [entry(1), entry(2), entry(3, "Nurse")]})
    )
    (tmp_path / "tracked.csv").write_text('company_seq,company_name\n1,"Acme, Inc"\n')
    monkeypatch.setenv("SERVICE", tmp_path.as_uri())
    tracked_option = f"--tracked {tmp_path}/tracked.csv"
    landing_dir = tmp_path / "landing"

    hirestrata(
        f"job fetch {tracked_option} --url $SERVICE/{{company}}-{{page}}.json --landing {landing_dir} --run-id 7"
    )
    assert "rows_written=3" in hirestrata(
        f"job run {in_lake} {tracked_option} --pages {landing_dir} --run-ids 7 --run-name daily"
    )
    assert "|acme,|data_ai|2|1.0|" in hirestrata(
        f"report primary_focus {in_lake} --month 2026-01"
    )
    assert "|3|" in hirestrata(
        f"report sql {in_lake} --statement 'SELECT count(*) FROM {{silver}}'"
    )
    assert "months=['2026-01']" in hirestrata(
        f"job gold_refresh {in_lake} --months 2026-01"
    )
    assert "company_tech_mix/write-000000001" in hirestrata(
        f"report unused_folders {in_lake}"
    )


def test_stream_processes_available_files_and_terminates(
    hirestrata, in_lake, spark, tmp_path
):
    postings(spark, make_posting("1"), make_posting("2")).write.parquet(
        f"{tmp_path}/arriving"
    )
    hirestrata(f"stream gold {in_lake} --postings {tmp_path}/arriving")
    assert "|data_ai|2|" in hirestrata(
        f"report domain_demand {in_lake} --month 2026-01"
    )


def test_rules_round_trip_through_csv(hirestrata, spark, tmp_path):
    hirestrata(f"report built_in_rules --output {tmp_path}/rules.csv --format csv")
    assert_same_rows(
        read_csv_list(spark, f"{tmp_path}/rules.csv", TITLE_RULES_SCHEMA),
        reclassify.built_in_rules(spark),
    )


def test_rejects_csv_with_mismatched_header(spark, tmp_path):
    (tmp_path / "tracked.csv").write_text("rank,name\n1,Acme\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv_list(
            spark, f"{tmp_path}/tracked.csv", TRACKED_COMPANIES_SCHEMA
        ).collect()


def test_query_accepts_parameters_as_cli_options(hirestrata, odd_dir):
    assert "|data_ai|" in hirestrata(
        f"query domain_demand --data-dir {odd_dir} --month 2026-01"
    )
    assert "|data_ai|" not in hirestrata(
        f"query domain_demand --data-dir {odd_dir} --month 2030-01"
    )
