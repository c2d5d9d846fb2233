from __future__ import annotations

import pytest
from pyspark.sql.functions import collect_set, sort_array
from pyspark.sql.streaming import DataStreamReader

from eventfold import cli
from eventfold.parcels.store import ParcelStore
from eventfold.plans import messages_sql, parcels_sql, points_sql
from eventfold.sources.tables import read_table, table_path, trigger_bytes
from eventfold.streaming.readings import RunningLists
from tests.comparison import assert_same_rows, connect_duckdb
from tests.rows import collect_sorted_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *args: spark)


@pytest.fixture
def land(spark, awkward_dir, tmp_path):
    """Provide a helper that appends a table's filtered rows to a landing directory and returns its path."""

    def append_rows(table: str, condition: str, dir_name: str | None = None) -> str:
        landing_dir = str(tmp_path / (dir_name or table))
        read_table(spark, awkward_dir, table).filter(condition).write.mode(
            "append"
        ).parquet(landing_dir)
        return landing_dir

    return append_rows


@pytest.fixture
def expected(awkward_dir):
    return lambda sql: connect_duckdb(awkward_dir).sql(sql).to_arrow_table()


def _drop_from_catalog(namespace, view_name: str) -> None:
    """Drop the view and all storage tables to simulate the catalog of a new session."""
    namespace.spark.sql(f"DROP VIEW IF EXISTS {namespace.table(view_name).name}")
    for table_name in namespace.storage().table_names():
        namespace.storage().table(table_name).drop()


def test_list_prints_every_job_with_description(capsys):
    assert cli.main(["list"]) == 0
    listed_jobs = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_jobs] == list(cli.discover_builtin_jobs())


def test_run_writes_output_and_dry_run_prints_row_count(
    spark, awkward_dir, folder, capsys
):
    assert (
        cli.main(["run", "parcel_stale_states", awkward_dir, "--output", folder]) == 0
    )
    assert cli.main(["run", "parcel_stale_states", awkward_dir, "--dry-run"]) == 0
    assert capsys.readouterr().out == f"{spark.read.parquet(folder).count()} rows\n"


def test_load_histories_reads_json_lines(spark, tmp_path, folder):
    lines = [
        '{"code": "007", "batch_no": 1, "statuses": [{"status": " pdd", "status_date": ""}, null]}',
        '{"code": "008", "batch_no": 1, "statuses": []}',
        '{"batch_no": 2, "statuses": [{"status": "DOR"}]}',
    ]
    (tmp_path / "updates.json").write_text("\n".join(lines))
    assert cli.main(["load-histories", str(tmp_path / "updates.json"), folder]) == 0
    assert collect_sorted_rows(spark.read.parquet(folder).drop("version")) == [
        (None, 2, 0, "DOR", None),
        ("007", 1, 0, " pdd", ""),
        ("007", 1, 1, None, None),
    ]


def test_parcel_state_applies_new_batches_incrementally(
    spark, awkward_dir, folder, land, expected
):
    initial_path = table_path(awkward_dir, "parcel_states")
    for batch_filter in ("batch_no < 2", "batch_no >= 2"):
        assert (
            cli.main(
                [
                    "parcel-state",
                    land("parcel_updates", batch_filter),
                    folder,
                    "--initial",
                    initial_path,
                ]
            )
            == 0
        )
    assert_same_rows(
        ParcelStore(spark, folder).current(), expected(parcels_sql.STATE_FROM_STORED)
    )


def test_replay_logs_exits_with_error_on_corrupt_log(tmp_path, folder):
    (tmp_path / "logs").mkdir()
    # Synthetic event log with a malformed first line.
    (tmp_path / "logs/eventlog").write_text(
        '{"Event\n{"Event": "SparkListenerLogStart"}\n'
    )
    assert cli.main(["replay-logs", str(tmp_path / "logs"), folder]) == 1


def test_follow_logs_processes_appended_events(tmp_path, folder, capsys):
    (tmp_path / "logs/nightly").mkdir(parents=True)
    # Synthetic event log.
    (tmp_path / "logs/nightly/eventlog").write_text(
        '{"Event": "SparkListenerJobStart", "Job ID": 0}\n'
    )
    assert cli.main(["follow-logs", str(tmp_path / "logs"), folder, "--drain"]) == 0
    assert "|nightly|1|1|0|false|" in capsys.readouterr().out.replace(" ", "")
    with (tmp_path / "logs/nightly/eventlog").open("a") as log_file:
        log_file.write(
            '{"Event": "SparkListenerJobEnd", "Job ID": 0}\n{"Event": "SparkListenerApplicationEnd"}\n'
        )
    assert cli.main(["follow-logs", str(tmp_path / "logs"), folder, "--drain"]) == 0
    assert "|nightly|1|0|0|true|" in capsys.readouterr().out.replace(" ", "")


def test_running_lists_from_files(awkward_dir, folder, capsys):
    source_args = ["--files", table_path(awkward_dir, "reading_messages")]
    assert (
        cli.main(
            [
                "running-lists",
                "readings",
                folder,
                *source_args,
                "--state-partitions",
                "2",
                "--drain",
            ]
        )
        == 0
    )
    assert "lonely" in capsys.readouterr().out


def test_customer_join_resumes_after_table_is_dropped_from_catalog(
    spark, namespace, folder, land, expected
):
    table = f"{namespace.name}.pairs"
    for batch_filter in ("batch_no < 2", "batch_no >= 2"):
        _drop_from_catalog(namespace, "pairs")
        land("customer_messages", batch_filter, "topics")
        source_args = ["--files", land("transaction_messages", batch_filter, "topics")]
        assert (
            cli.main(
                [
                    "join-customers",
                    table,
                    folder,
                    *source_args,
                    "--state-partitions",
                    "2",
                    "--drain",
                ]
            )
            == 0
        )
    assert_same_rows(spark.table(table), expected(messages_sql.CUSTOMER_PAIRS))


def test_point_join_resumes_after_table_is_dropped_from_catalog(
    spark, awkward_dir, namespace, folder, land, expected
):
    table = f"{namespace.name}.pairs"
    batch_numbers_df = read_table(spark, awkward_dir, "parcel_events").select(
        "batch_no"
    )
    batch_numbers_df = batch_numbers_df.union(
        read_table(spark, awkward_dir, "mpok_events").select("batch_no")
    )
    for batch_no in batch_numbers_df.agg(sort_array(collect_set("batch_no"))).first()[
        0
    ]:
        _drop_from_catalog(namespace, "pairs")
        landing_dirs = [
            land(name, f"batch_no = {batch_no}")
            for name in ("mpok_events", "parcel_events")
        ]
        assert (
            cli.main(
                [
                    "join-points",
                    *landing_dirs,
                    table,
                    folder,
                    "--state-partitions",
                    "2",
                    "--drain",
                ]
            )
            == 0
        )
    assert_same_rows(spark.table(table), expected(points_sql.ON_TIME_PAIRS))
    _drop_from_catalog(namespace, "pairs")
    assert cli.main(["repair-points", *landing_dirs, table, folder]) == 0
    assert_same_rows(spark.table(f"{table}_complete"), expected(points_sql.ALL_PAIRS))


def test_max_bytes_defers_rows_and_watch_shows_complete_lists(
    spark, folder, land, expected, capsys
):
    for batch_filter in ("batch_no < 2", "batch_no >= 2"):
        source_args = [
            "--files",
            land("reading_messages", batch_filter),
            "--max-bytes",
            "1",
        ]
    options = ["--state-partitions", "2", "--watch", "--drain"]
    assert cli.main(["running-lists", "readings", folder, *source_args, *options]) == 0
    assert "Trigger 1" in capsys.readouterr().out
    assert_same_rows(
        RunningLists(spark, folder).result(), expected(messages_sql.RUNNING_LISTS)
    )


def test_streaming_commands_set_per_trigger_limits(
    spark, tmp_path, namespace, monkeypatch
):
    limits, jobs = [], []
    original_option = DataStreamReader.option

    def record_limit(reader, name, value):
        limits.extend([value] * name.endswith("PerTrigger"))
        return original_option(reader, name, value)

    monkeypatch.setattr(DataStreamReader, "option", record_limit)
    monkeypatch.setattr(cli, "_stream", lambda job, *args: jobs.append(job))
    empty_dir = str(tmp_path)
    table = f"{namespace.name}.pairs"
    cli.main(["follow-logs", empty_dir, f"{empty_dir}/_logs", "--max-files", "3"])
    cli.main(
        [
            "join-customers",
            table,
            f"{empty_dir}/_customers",
            "--files",
            empty_dir,
            "--max-bytes",
            "5",
        ]
    )
    cli.main(
        [
            "join-points",
            empty_dir,
            empty_dir,
            f"{table}_of_points",
            f"{empty_dir}/_points",
        ]
    )
    assert [jobs[0].max_files, *limits] == [3, 5, 5, *[trigger_bytes(spark)] * 2]


def test_point_join_drops_no_pairs_with_max_bytes(
    spark, namespace, folder, tmp_path, awkward_dir, expected, capsys
):
    landing_dirs = {
        name: str(tmp_path / name) for name in ("mpok_events", "parcel_events")
    }
    # Write the newest rows first to simulate out-of-order arrival.
    for batch_filter in ("batch_no >= 2", "batch_no < 2"):
        for name, landing_dir in landing_dirs.items():
            read_table(spark, awkward_dir, name).filter(batch_filter).coalesce(
                1
            ).write.mode("append").parquet(landing_dir)
    table = f"{namespace.name}.pairs"
    assert (
        cli.main(
            [
                "join-points",
                *landing_dirs.values(),
                table,
                folder,
                "--max-bytes",
                "1",
                "--drain",
            ]
        )
        == 0
    )
    assert_same_rows(spark.table(table), expected(points_sql.ALL_PAIRS))
    assert capsys.readouterr().out.endswith("\n0 rows came too late\n")


def test_stopped_job_resumes_after_rescaling_state_partitions(
    spark, folder, land, expected
):
    def process_batches(batch_filter: str) -> None:
        source_args = ["--files", land("reading_messages", batch_filter)]
        assert (
            cli.main(
                [
                    "running-lists",
                    "readings",
                    folder,
                    *source_args,
                    "--state-partitions",
                    "1",
                    "--drain",
                ]
            )
            == 0
        )

    process_batches("batch_no < 2")
    assert cli.main(["rescale", folder, "3"]) == 0
    process_batches("batch_no >= 2")
    job = RunningLists(spark, folder)
    assert_same_rows(job.result(), expected(messages_sql.RUNNING_LISTS))
    assert (
        spark.read.load(job.checkpoint("lists"), "state-metadata").first().numPartitions
        == 3
    )


def test_superseded_lists_expired_output_from_previous_run(
    spark, folder, land, capsys, new_run
):
    assert (
        cli.main(["parcel-state", land("parcel_updates", "batch_no < 2"), folder]) == 0
    )
    previous_versions = ParcelStore(spark, folder).states.versions()
    new_run()
    assert (
        cli.main(
            [
                "parcel-state",
                land("parcel_updates", "batch_no >= 2"),
                folder,
                "--keep-versions",
                "1",
            ]
        )
        == 0
    )
    capsys.readouterr()
    assert cli.main(["superseded", folder]) == 0
    state_paths = [
        f"{folder}/states/version={version}" for version in previous_versions
    ]
    assert capsys.readouterr().out.split() == [
        f"{folder}/quarantine/manifests/{previous_versions[-1]}.json",
        *state_paths,
    ]
