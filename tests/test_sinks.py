import shutil
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows_equal
from tests.failures import crash_after, crash_before
from tests.rows import DAYS, time_at, list_data_files, create_df, append_rows
from tickloom.session import defaults_applied
from tickloom.sources import files
from tickloom.sources.sinks import AppendSink, Layout, MergeSink
from tickloom.sources.table import PARQUET_OPTIONS, Table, materialize

EVENTS = Table("events", {"key": "string", "ts": "timestamp"})
A = ("a", time_at(0))
B = ("b", time_at(1 * DAYS))
C = ("c", time_at(2 * DAYS))


@pytest.fixture
def sink(spark, folder):
    return MergeSink(spark, EVENTS, folder, Layout.by_date("day", "ts", "key"))


def overwrite_sink(sink, rows):
    with sink.load() as load:
        load.replace_all(create_df(sink.spark, EVENTS, rows))


def test_unwritten_table_reads_as_empty(spark, sink, folder):
    assert sink.resume() is None
    assert_rows_equal(sink.read(), [])
    assert_rows_equal(AppendSink(spark, EVENTS, f"{folder}/log").read(), [])


def test_externally_written_table_is_not_overwritten(spark, sink, folder):
    path = append_rows(folder, EVENTS, [A])
    with pytest.raises(FileExistsError):
        EVENTS.replace(create_df(spark, EVENTS, [B]), folder)
    with pytest.raises(FileExistsError):
        overwrite_sink(sink, [B])
    assert_rows_equal(EVENTS.read(spark, path), [A])


def test_read_raises_after_failed_overwrite(spark, folder):
    df = create_df(spark, EVENTS, [A])
    EVENTS.replace(df, folder)
    with pytest.raises(Exception, match="simulated crash"):
        EVENTS.replace(
            spark.range(1).selectExpr(
                "raise_error('simulated crash') || '' AS key", "now() AS ts"
            ),
            folder,
        )
    with pytest.raises(FileNotFoundError, match="not complete"):
        EVENTS.read_from(spark, folder)
    EVENTS.replace(df, folder)
    assert_rows_equal(EVENTS.read_from(spark, folder), [A])


def test_append_is_idempotent_per_load(spark, folder):
    log = AppendSink(spark, EVENTS, folder)
    for load_no, row in [(0, A), (1, B), (1, C)]:
        log.append(create_df(spark, EVENTS, [row]), load_no)
    assert_rows_equal(log.read(), [(*A, 0), (*B, 1)])
    assert_rows_equal(log.read_loads([1, 2]), [B])


def test_load_is_not_visible_until_committed(spark, folder):
    log = AppendSink(spark, EVENTS, f"{folder}/log")
    with crash_before(files, "move_into"):
        log.append(create_df(spark, EVENTS, [A]), 0)
    assert_rows_equal(log.read(), [])
    log.append(create_df(spark, EVENTS, [B]), 0)
    assert_rows_equal(log.read(), [(*B, 0)])


def test_interrupted_move_resumes_with_same_staged_files(spark, folder):
    log = AppendSink(spark, EVENTS, folder)
    df = create_df(spark, EVENTS, [A, B, C]).repartitionByRange(3, "key")
    with crash_before(files, "move_into"):
        log.append(df, 0)
    staged_files = sorted(Path(folder, "_staged", "0").glob("*.parquet"))
    Path(log.folder_of(0)).mkdir()
    shutil.copy(staged_files[0], log.folder_of(0))

    log.append(df, 0)
    assert list_data_files(folder) == {
        f"load_no=0/{file.name}" for file in staged_files
    }


def test_replace_partitions_preserves_other_partitions_and_can_empty_one(spark, sink):
    overwrite_sink(sink, [A, B, C])
    files_before = list_data_files(sink.path)
    moved_row = ("b", time_at(2 * DAYS + 1))
    with sink.load() as load:
        load.replace_partitions(
            create_df(spark, EVENTS, [moved_row, C]),
            ["day=2024-01-02", "day=2024-01-03"],
        )

    assert sink.resume() == 1
    assert_rows_equal(spark.read.parquet(sink.path).drop("day"), [A, moved_row, C])
    assert {
        Path(file).parent.name for file in files_before & list_data_files(sink.path)
    } == {"day=2024-01-01"}


def test_crash_before_commit_discards_staged_load(spark, sink, folder):
    overwrite_sink(sink, [A])
    log = AppendSink(spark, Table("log", EVENTS.types), f"{folder}/log")
    with crash_before(MergeSink, "_mark"), sink.load() as load:
        load.add(create_df(spark, EVENTS, [B]))
        load.log(log, create_df(spark, EVENTS, [B]))
    assert_rows_equal(sink.read(), [A])
    with sink.load() as load:
        load.add(create_df(spark, EVENTS, [C]))
    assert_rows_equal(sink.read(), [A, C])
    assert_rows_equal(log.read(), [])


@pytest.mark.parametrize("whole", [False, True], ids=["partitions", "whole table"])
def test_interrupted_overwrite_is_fully_readable_and_completes_on_resume(
    spark, sink, whole
):
    overwrite_sink(sink, [A, B])
    new_row = ("d", time_at(1))
    with crash_after(MergeSink, "_mark"), sink.load() as load:
        if whole:
            load.replace_all(create_df(spark, EVENTS, [A, new_row, B, C]))
        else:
            load.replace_partitions(
                create_df(spark, EVENTS, [A, new_row]), ["day=2024-01-01"]
            )
            load.add(create_df(spark, EVENTS, [C]))
    # Simulate the worst case: the partition's old files are deleted, but the new ones are not yet in place.
    for file in Path(sink.path, "day=2024-01-01").iterdir():
        file.unlink()

    assert_rows_equal(sink.read(), [A, new_row, B, C])
    assert_rows_equal(sink.read(since=time_at(1)), [new_row, B, C])
    assert sink.resume() == 1
    assert_rows_equal(spark.read.parquet(sink.path).drop("day"), [A, new_row, B, C])


def test_clustered_write_evaluates_input_once(spark, sink):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    with sink.load() as load:
        load.replace_all(
            create_df(spark, EVENTS, [A, B, C]).mapInArrow(count_rows, EVENTS.schema)
        )
    assert row_counter.value == 3


def test_read_since_prunes_earlier_partitions(spark, sink):
    overwrite_sink(sink, [A, B, C])
    recent_df = sink.read(since=time_at(DAYS + 1))
    assert_rows_equal(recent_df, [C])
    assert len(recent_df.inputFiles()) == 2


def test_large_partition_is_split_into_files_with_disjoint_time_ranges(spark, sink):
    rows = [(str(second), time_at(second * 7919 % 3000)) for second in range(3000)]
    with defaults_applied(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        overwrite_sink(sink, rows)
    footers = (
        pq.read_metadata(Path(sink.path, file)) for file in list_data_files(sink.path)
    )
    time_ranges = sorted(
        (stats.min, stats.max)
        for stats in (footer.row_group(0).column(1).statistics for footer in footers)
    )
    assert len(time_ranges) > 1
    assert all(earlier[1] < later[0] for earlier, later in pairwise(time_ranges))


def test_materialize_writes_to_checkpoint_dir_and_leaves_session_conf_unchanged(spark):
    materialized_df = materialize(create_df(spark, EVENTS, [A]), "copy")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )
    assert all(spark.conf.get(option, None) is None for option in PARQUET_OPTIONS)


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.get_shared_folder(cluster_session)
