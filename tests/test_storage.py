"""Test that output tables retain their last committed state, even when a write fails."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from crewledger.sources.schemas import ID, TEXT, make_struct
from crewledger.storage import files
from crewledger.storage.incremental import AppendTable, KeyedTable
from crewledger.storage.log import RecordLog
from crewledger.storage.paths import StoragePath
from crewledger.storage.versioned import PartitionedTable, SnapshotTable
from crewledger.storage.workspace import (
    IterationCheckpointer,
    materialized,
    get_shared_folder,
)
from tests.support.compare import values
from tests.support.failures import stopped_at

SCHEMA = make_struct(id=ID, name=TEXT)


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA).coalesce(1)


def test_log_preserves_record_order(output):
    log = RecordLog(output)
    assert log.latest() == {}
    for number in range(9):
        assert len(log) == number
        log.append({"number": number})
    assert [entry["number"] for entry in RecordLog(output)] == list(range(9))
    assert log[-1] == log.latest() == {"number": 8}


def test_create_text_does_not_overwrite_existing_file(output):
    (output / "note").create_text("first é")
    with pytest.raises(FileExistsError):
        (output / "note").create_text("second")
    assert (output / "note").read_text() == "first é"


def test_task_retry_leaves_one_complete_file(spark, output):
    uri = f"{files.create_output_folder(spark, output)}/part é.bin"
    with pytest.raises(ConnectionError), files.created(uri) as stream:
        stream.write(b"half")
        raise ConnectionError
    assert files.list_files(spark, output, "*").isEmpty()
    for _ in range(2):
        with files.created(uri) as stream:
            stream.write(b"whole")
    [path] = values(files.list_files(spark, output, "*"), "path")
    assert files.open_input_file(path).read() == b"whole"


def test_snapshot_reads_only_committed_writes(frame, output):
    table = SnapshotTable(output)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(frame((1, "first")))
    with stopped_at("00000001.json"):
        table.replace(frame((2, "unfinished")))
    assert values(table.read()) == [(1, "first")]
    table.replace(frame((3, "third")), partition_by=["id"])
    assert values(table.read()) == [(3, "third")]


def test_replace_overwrites_only_specified_partitions(frame, output):
    table = PartitionedTable(output, "name")
    partitions = ["a/b=c%20 d", "", "007", "emptied"]
    table.replace(frame(*enumerate(partitions)), partitions)
    table.replace(frame((9, "007")), ["007", "emptied"])
    assert values(table.read()) == [(0, partitions[0]), (1, ""), (9, "007")]
    assert values(table.read(["emptied"])) == []
    assert values(output.spark.read.parquet(str(output)), "id") == [0, 1, 9]
    with pytest.raises(ValueError, match="outside the named partitions"):
        table.replace(frame((5, "stray")), ["007"])
    assert values(table.read(["007"])) == [(9, "007")]


@pytest.mark.parametrize("moves", range(4))
def test_next_write_completes_interrupted_publish(frame, output, monkeypatch, moves):
    table = PartitionedTable(output, "name")
    move_into = StoragePath.move_into
    allowed = [0] * moves
    table.replace(frame((1, "a")), ["a"])
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(
            StoragePath, "move_into", lambda *paths: allowed.pop() or move_into(*paths)
        )
        table.replace(frame((2, "a")), ["a"])
    with pytest.raises(RuntimeError, match="unfinished"):
        table.read()
    table.replace(frame((3, "b")), ["b"])
    assert values(output.spark.read.parquet(str(output))) == [(2, "a"), (3, "b")]


def test_replace_archives_old_files_and_preserves_unmanaged_files(spark, frame, output):
    (output / "_note").create_text("not the table's")
    for number in (1, 2):
        SnapshotTable(output).replace(frame((number, "x")))
    assert values(spark.read.parquet(str(output)), "id") == [2]
    assert values(spark.read.parquet(f"{output}/_history/replaced-by=2"), "id") == [1]
    assert (output / "_note").exists() and (output / "_SUCCESS").exists()


def test_backfill_retries_only_uncommitted_partitions(frame, output):
    table = PartitionedTable(output, "name")
    batches = []

    def build_partitions(partitions):
        batches.append("".join(partitions))
        return frame(
            *[(len(batches), partition) for partition in partitions if partition != "b"]
        )

    with stopped_at("00000001.json"):
        table.backfill(list("abcde"), build_partitions, per_pass=2)
    table.backfill(list("abcde"), build_partitions, per_pass=2)
    assert batches == ["ab", "cd", "cd", "e"]
    assert values(table.read()) == [(1, "a"), (3, "c"), (3, "d"), (4, "e")]


def test_keyed_table_preserves_state_and_change_feed_across_compaction(frame, output):
    table = KeyedTable(output, SCHEMA, ["id"], compact_after=2)
    states = [
        [(1, "a"), (2, "b")],
        [(2, None), (3, "c")],
        [(2, None), (3, "c")],
        [],
        [(1, "back")],
    ]
    for state in states:
        table.merge(frame(*state))
        assert values(table.read()) == state
    feed = values(table.changes().where("id = 1"), "version", "change_type", "name")
    assert [change[1:] for change in feed] == [
        ("added", "a"),
        ("removed", "a"),
        ("added", "back"),
    ]


def test_merge_preserves_rows_outside_scope(frame, output):
    table = KeyedTable(output, SCHEMA, ["id"])
    table.upsert(frame((1, "a"), (2, "b"), (3, "c")))
    table.merge(frame((2, "new")), scope=frame((2, None), (3, None)).select("id"))
    assert values(table.read()) == [(1, "a"), (2, "new")]


def test_batch_reads_and_compacts_only_affected_partitions(spark, frame, output):
    table = KeyedTable(output, SCHEMA, ["id"], compact_after=2)
    table.upsert(frame(*[(n, "first") for n in range(100)]))
    key_df = frame((7, None)).select("id")
    assert len(table.read(key_df).inputFiles()) == 1 < len(table.read().inputFiles())
    for name in ("second", "third"):
        table.merge(frame((7, name)), key_df)
    assert (
        len([path for path in table.read().inputFiles() if "version=1" not in path])
        == 1
    )
    assert values(table.read(key_df)) == [(7, "third")] and table.read().count() == 100

    feed_df = table.changes(since=2)
    assert (
        values(feed_df, "version", "name") == [(3, "third")]
        and len(feed_df.inputFiles()) == 1
    )


def test_checkpointer_retains_only_latest_iteration(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.store(spark.range(3))
    path = Path(urlparse(first_df.inputFiles()[0]).path)
    assert checkpointer.store(first_df.where("id > 0")).count() == 2
    assert not path.exists()


def test_append_is_idempotent_per_batch_id(frame, output):
    table = AppendTable(output, SCHEMA, compact_after=2)
    for batch_id in (0, 0, 1, 2, 1, 3):
        table.append(frame((batch_id, "x"), (batch_id, "x")), batch_id)
    assert values(table.read(), "id") == [0, 0, 1, 1, 2, 2, 3, 3]


def test_materialized_writes_to_shared_folder_and_cleans_up_on_exit(spark):
    with materialized(spark.range(3)) as df:
        path = Path(urlparse(df.inputFiles()[0]).path)
        assert path.is_relative_to(urlparse(str(get_shared_folder(spark))).path)
        assert df.count() == 3
    assert not path.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
