import shutil

import pytest

from gatesift.cli import COMMANDS, main
from tests.builders import (
    OWN_IP,
    as_json,
    at,
    row_multiset,
    event,
    request,
    response,
    rows,
    write_inputs,
    write_tree,
)


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_command(command: str, *flags: str, **options):
        result_path = str(tmp_path_factory.mktemp("result") / "rows")
        main(
            [
                command,
                *flags,
                *(f"--{name}={value}" for name, value in options.items()),
                f"--save={result_path}",
            ],
            spark,
        )
        return spark.read.parquet(result_path)

    return run_command


@pytest.fixture
def raw(tmp_path) -> str:
    files = {
        "firewall/1.json": as_json([event(), event(OWN_IP)]),
        "http/1.json": as_json(request()),
        # Synthetic corrupt file for testing.
        "http/2.json": "timed out",
        "feeds/Blocklist.txt": "192.0.2.1\n# comment\n",
        "countries.csv": "Name,Code\nAland,AA\n",
    }
    return write_tree(tmp_path / "raw", files)


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert "--save" in capsys.readouterr().out


def test_ingest_sql_and_rescore_end_to_end(run, raw, tmp_path):
    scoring_options = {"tables": tmp_path / "tables", "feeds": f"{raw}/feeds"}
    feed_config = as_json({"address_feeds": ["Blocklist"], "network_feeds": []})
    run(
        "ingest",
        raw=raw,
        countries=f"{raw}/countries.csv",
        exclude=OWN_IP,
        sources=feed_config,
        **scoring_options,
    )
    assert rows(
        run(
            "sql",
            tables=scoring_options["tables"],
            statement="SELECT matched_feeds FROM firewall",
        )
    ) == ["Blocklist"]
    assert run("rescore", sources=feed_config, **scoring_options).isEmpty()
    with pytest.raises(SystemExit, match="feed 'AbuseIPDB' not found"):
        run("rescore", **scoring_options)


def test_check_stream_and_scrub_raw_files(spark, run, raw, awkward_dir, tmp_path):
    assert row_multiset(run("check-files", raw=raw, output=tmp_path), "status") == {
        "ok": 2,
        "broken": 1,
    }
    assert row_multiset(
        run("check-feeds", feeds=f"{raw}/feeds", output=tmp_path), "kind"
    ) == {"ipv4": 1, "invalid": 1}
    assert rows(spark.read.parquet(f"{tmp_path}/rejects")) == [
        ("Blocklist", "# comment")
    ]
    assert (
        run(
            "stream",
            name="firewall-files",
            landing=raw,
            inputs=awkward_dir,
            state=tmp_path / "state",
        ).count()
        == 1
    )
    statuses = [
        rows(run("scrub", *flags, raw=raw, exclude=OWN_IP), "status")
        for flags in (["--dry-run"], [], [])
    ]
    assert statuses == [["scrubbed"], ["scrubbed"], ["clean"]]


def test_create_backfill_purge_and_merge_stores(run, tmp_path):
    inputs = write_inputs(
        tmp_path / "inputs",
        firewall_events=[event(OWN_IP, at(hours=1))],
        api_responses=[response(1, at(0), [event()])],
        site_zones=[{"zoneId": "id-a", "name": "a.example"}],
    )
    store = tmp_path / "hourly"
    assert rows(run("store", layout="hourly", inputs=inputs, store=store)) == [
        ("2025-03-20", "01", 1)
    ]
    assert (
        run(
            "backfill", inputs=inputs, store=store, now=at(hours=2).isoformat(), days=1
        ).count()
        == 26
    )
    with pytest.raises(ValueError, match="not partitioned by event_date"):
        run("purge", layout="requests", store=store, exclude=OWN_IP)
    purge_report_df = run("purge", layout="hourly", store=store, exclude=OWN_IP)
    assert row_multiset(purge_report_df, "store_hour", "status") == {
        ("00", "clean"): 1,
        ("01", "emptied"): 1,
    }
    assert run("merge", inputs=inputs, store=tmp_path / "events").count() == 1
    with pytest.raises(SystemExit, match="exists already"):
        run("store", layout="hourly", inputs=inputs, store=store)


def test_query_prints_results_and_reports_unknown_name_or_missing_input(
    spark, awkward_dir, tmp_path, capsys
):
    main(["query", "--name=waf.fw_actions", f"--inputs={awkward_dir}"], spark)
    assert "fw_action" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="choose from: .*waf.fw_actions"):
        main(["query", "--name=nonsense", f"--inputs={awkward_dir}"], spark)
    shutil.copy(f"{awkward_dir}/exclusion_lists.parquet", tmp_path)
    with pytest.raises(SystemExit, match="'firewall_events' not found"):
        main(["query", "--name=waf.fw_actions", f"--inputs={tmp_path}"], spark)
