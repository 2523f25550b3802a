"""End-to-end CLI tests, from CSV input to report output. All players are fictional."""

import pyarrow.parquet as pq
import pytest

from batledger import cli
from batledger.catalog import QUERIES
from batledger.sources.warehouse import Warehouse
from batledger.streaming import feed
from tests.support import assert_matches_sql, to_sorted_tuples

BATTING_CSV = """\
any,header,will,do
ames01,1953,1,AAA,NA,150,500,80,150,30,5,20,90,1,1,50,60,,5,2,5,9
ames01,1954,1,AAA,NA,100,400,60,120,20,0,10,50,0,0,40,50,1,0,0,0,5
ames01,1954,2,BBB,NA,20,80,9,23,0,0,0,7,0,0,10,9,0,0,0,10,1
broken,1954,one
"""

PEOPLE_CSV = """\
header
ames01,1930,7,4,Aland,,"Port, East",,,,,,,Al,Ames,Alan,180,72,L,R,1953-04-01,,,
"""


@pytest.fixture
def run(spark, tmp_path, monkeypatch, request):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    namespace = request.node.name
    location = str(tmp_path / "warehouse")

    def run_command(*args):
        cli.main([*map(str, args), "--warehouse", location, "--namespace", namespace])
        return Warehouse(spark, namespace, location)

    return run_command


def test_csv_to_report_end_to_end(run, tmp_path):
    batting_path = tmp_path / "batting.csv"
    people_path = tmp_path / "people.csv"
    batting_path.write_text(BATTING_CSV)
    people_path.write_text(PEOPLE_CSV)

    assert run("load-batting", batting_path, "--strict").seasons.scan().isEmpty()
    warehouse = run("build", batting_path, people_path)
    assert to_sorted_tuples(warehouse.people.scan(), "birthcity", "weight") == [
        ("Port, East", 180.0)
    ]
    assert to_sorted_tuples(
        warehouse.seasons.scan(), "yearid", "teamid", "batting_avg", "obp"
    ) == [
        (1953, "AAA", 0.3, 205 / 555),
        (1954, "BBB", 23 / 80, 0.33),
    ]

    run("backfill", tmp_path / "report")
    report_text = "".join(
        path.read_text() for path in (tmp_path / "report").glob("part-*")
    )
    assert "\tames01\t1954\t23\t80\t Hits = 23\t At Bats = 80\t0.287\n" in report_text
    assert run("reset").seasons.scan().isEmpty()


def test_stream_processes_input_directory(run, awkward_data, awkward_dir, tmp_path):
    awkward_data.records.write.parquet(str(tmp_path / "inbox"))
    warehouse = run("stream", "revision-activity", tmp_path / "inbox")
    assert_matches_sql(
        feed.read_revision_activity(warehouse), "stream_revision_activity", awkward_dir
    )


def test_query_writes_all_rows(run, awkward_data, awkward_dir, tmp_path):
    cli.main(["query", "named_seasons", awkward_dir, "--output", str(tmp_path / "out")])
    assert pq.read_table(tmp_path / "out").num_rows == awkward_data.seasons.count()


def test_list_describes_each_query_in_one_line(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
