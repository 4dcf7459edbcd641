"""Tests for table write modes and recovery from interrupted writes."""

from itertools import count
from pathlib import Path
from threading import Timer
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql.functions import raise_error

from closebook.operators import joins
from closebook.operators.merge import MergeKeyError, upsert, upsert_latest
from closebook.schemas import INT, LONG, STRING, schema
from closebook.session import CHECKPOINT_SETTING, create_scratch_dir, get_checkpoint_dir
from closebook.sources import publishing
from closebook.sources.files import (
    compact,
    count_files_by_partition,
    list_superseded_writes,
)
from closebook.sources.literals import create_local_df
from closebook.sources.publishing import (
    PENDING,
    SUPERSEDED,
    PartialPublishError,
    WriteMode,
)
from closebook.sources.tables import (
    SchemaChangeError,
    Table,
    Write,
    has_commit_marker,
    write_atomically,
)
from tests.building import list_parquet_files
from tests.comparing import to_sorted_tuples
from tests.shuffles import shuffled_while_writing
from tests.stopping import Stop, fail_after_moves

TABLE_SCHEMA = schema(month=INT, key=STRING, value=LONG)
INITIAL_ROWS = [(1, "a", 1), (1, "b", 2), (2, "c", 3), (3, "d", 4)]


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(spark, TABLE_SCHEMA, values)


@pytest.fixture
def table(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path / "a root"), "values", TABLE_SCHEMA, ["month"])
    table.append(rows(*INITIAL_ROWS))
    return table


def test_missing_table_reads_as_empty(spark, tmp_path):
    df = Table(
        spark, str(tmp_path / "nowhere"), "values", TABLE_SCHEMA, ["month"]
    ).read()
    assert (df.schema, df.count()) == (TABLE_SCHEMA, 0)


def test_self_overwrite_succeeds_and_retains_superseded_files(table):
    files_before = list_parquet_files(table.path)
    table.overwrite(table.read().filter("month = 1"))
    assert to_sorted_tuples(table.read()) == INITIAL_ROWS[:2]
    (superseded_dir,) = Path(table.root, SUPERSEDED).iterdir()
    assert list_parquet_files(superseded_dir / table.name) == files_before


def test_upsert_replaces_whole_rows_and_preserves_other_partitions(table, rows):
    untouched_files = list_parquet_files(f"{table.path}/month=2")
    for _ in range(2):
        upsert(
            table,
            rows((1, "a", None), (4, "e", 5)).select("value", "key", "month"),
            ["key"],
        )
        assert to_sorted_tuples(table.read()) == [
            (1, "a", None),
            *INITIAL_ROWS[1:],
            (4, "e", 5),
        ]
    assert list_parquet_files(f"{table.path}/month=2") == untouched_files


@pytest.mark.parametrize("source", [[(1, None, 1)], [(1, "x", 1), (1, "x", 1)]])
def test_upsert_rejects_null_and_duplicate_keys(table, rows, source):
    with pytest.raises(MergeKeyError):
        upsert(table, rows(*source), ["key"])
    assert to_sorted_tuples(table.read()) == INITIAL_ROWS


@pytest.mark.parametrize(
    ("columns", "message"),
    [
        (["*", "'x' AS note"], "note was added"),
        (["month", "key"], "value was removed"),
        (
            ["month", "key", "double(value) AS value"],
            "value was retyped from bigint to double",
        ),
    ],
)
def test_upsert_rejects_schema_changes_even_if_table_is_redeclared(
    table, columns, message
):
    source_df = table.read().selectExpr(*columns)
    redeclared = Table(
        table.spark, table.root, table.name, source_df.schema, table.partition_by
    )
    for target in (table, redeclared):
        with pytest.raises(SchemaChangeError, match=message):
            upsert(target, source_df, ["key"])
    assert to_sorted_tuples(table.read()) == INITIAL_ROWS


def test_upsert_latest_keeps_highest_version_regardless_of_arrival_order(table, rows):
    upsert_latest(
        table, rows((1, "a", 9), (1, "a", 5), (1, "b", 0)), ["key"], ["value"]
    )
    assert to_sorted_tuples(table.read()) == [(1, "a", 9), *INITIAL_ROWS[1:]]


def test_failed_write_leaves_table_unchanged_and_no_pending_files(table, rows):
    failing_df = table.read().withColumn("value", raise_error("broken").cast("long"))
    with pytest.raises(Exception, match="broken"):
        write_atomically(
            [
                Write(table, WriteMode.APPEND, rows((9, "z", 0))),
                Write(table, WriteMode.OVERWRITE, failing_df),
            ]
        )
    assert to_sorted_tuples(table.read()) == INITIAL_ROWS
    assert not list(Path(table.root, PENDING).iterdir())


@pytest.mark.parametrize(
    ("mode", "kept"),
    [
        (WriteMode.APPEND, INITIAL_ROWS),
        (WriteMode.OVERWRITE, []),
        (WriteMode.OVERWRITE_PARTITIONS, INITIAL_ROWS[3:]),
    ],
)
def test_publish_interrupted_at_any_move_fails_reads_until_recovered(
    spark, tmp_path, rows, mode, kept
):
    new_rows = [(1, "x", 7), (2, "y", 8), (5, "z", 9)]
    for num_moves in count():
        root = str(tmp_path / str(num_moves))
        table = Table(spark, root, "values", TABLE_SCHEMA, ["month"])
        log_table = Table(spark, root, "log", TABLE_SCHEMA)
        table.append(rows(*INITIAL_ROWS))
        interrupted = False
        try:
            with fail_after_moves(num_moves):
                write_atomically(
                    [
                        Write(table, mode, rows(*new_rows)),
                        Write(log_table, WriteMode.APPEND, rows(*new_rows)),
                    ],
                    "done/1",
                )
        except Stop:
            interrupted = True
            with pytest.raises(PartialPublishError), patch.object(
                publishing, "PATIENCE_SECONDS", 0
            ):
                table.read()
            table.recover()
        assert to_sorted_tuples(table.read()) == sorted(kept + new_rows)
        assert to_sorted_tuples(log_table.read()) == new_rows
        assert has_commit_marker(table, "done/1")
        if not interrupted:
            break
    assert (
        num_moves
        == {
            WriteMode.APPEND: 5,
            WriteMode.OVERWRITE: 4,
            WriteMode.OVERWRITE_PARTITIONS: 7,
        }[mode]
    )


def test_recovery_completes_interrupted_parallel_file_moves(table, rows):
    new_rows = [(month, "x", month) for month in range(1, 41)]
    with pytest.raises(Stop), fail_after_moves(10):
        table.append(rows(*new_rows))
    table.recover()
    assert to_sorted_tuples(table.read()) == sorted(INITIAL_ROWS + new_rows)


def test_superseded_files_are_safe_to_expire_after_write_completes(spark, table, rows):
    def get_superseded_report():
        return to_sorted_tuples(
            list_superseded_writes(spark, table.root),
            "table",
            "files",
            "safe_to_expire",
        )

    assert get_superseded_report() == []
    with pytest.raises(Stop), fail_after_moves(1):
        table.overwrite(rows((1, "x", 7)))
    assert get_superseded_report() == [("values", 3, False)]
    table.recover()
    assert get_superseded_report() == [("values", 3, True)]


def test_reader_waits_for_in_progress_publish(table, rows):
    with pytest.raises(Stop), fail_after_moves(1):
        table.overwrite(rows((1, "x", 7)))
    Timer(0.5, table.recover).start()
    assert to_sorted_tuples(table.read()) == [(1, "x", 7)]


def test_leftover_staging_dir_of_published_write_does_not_overwrite_data(
    spark, tmp_path, rows
):
    table = Table(spark, str(tmp_path), "values", TABLE_SCHEMA, ["month", "value"])
    table.append(rows(*INITIAL_ROWS))
    staging_dir = tmp_path / PENDING / "partly-removed"
    (staging_dir / WriteMode.OVERWRITE_PARTITIONS / table.name / "month=1").mkdir(
        parents=True
    )
    (staging_dir / "_WRITTEN").touch()
    table.recover()
    assert to_sorted_tuples(table.read()) == INITIAL_ROWS


def test_compaction_preserves_rows_and_skips_compacted_partitions(table, rows):
    table.append(rows((1, "a", 1), (1, None, None), (2, "c", 3)))
    rows_before = to_sorted_tuples(table.read())
    untouched_files = list_parquet_files(f"{table.path}/month=3")
    with pytest.raises(Stop), fail_after_moves(1):
        compact(table)
    compact(table)
    assert to_sorted_tuples(table.read()) == rows_before
    assert to_sorted_tuples(count_files_by_partition(table), "month", "files") == [
        (1, 1),
        (2, 1),
        (3, 1),
    ]
    assert list_parquet_files(f"{table.path}/month=3") == untouched_files


def test_compaction_splits_large_partition_of_identical_rows_into_multiple_files(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), "values", TABLE_SCHEMA, ["month"])
    duplicates_df = spark.range(0, 4000, 1, 40).selectExpr(
        "1 AS month", "'a' AS key", "1L AS value"
    )
    table.as_distributed().append(duplicates_df)
    compact(
        table, target_file_bytes=count_files_by_partition(table).first()["bytes"] // 10
    )
    assert 1 < count_files_by_partition(table).first()["files"] <= 10
    assert table.read().count() == 4000


def test_scratch_dir_is_created_under_checkpoint_dir(spark):
    assert create_scratch_dir(spark).startswith(
        f"file:{spark.conf.get(CHECKPOINT_SETTING)}/"
    )


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("limit, shuffled", [(500, 7), (3, 102), (0, 201)])
def test_upsert_avoids_shuffling_unchanged_rows_within_broadcast_limit(
    table, rows, limit, shuffled
):
    existing_rows = [
        (month, f"{month}-{n:02}", n) for month in (1, 2) for n in range(100)
    ]
    updates = [
        (1, "1-00", -1),
        (1, "1-new", -1),
        *((2, f"2-{n:02}", -1) for n in range(5)),
    ]
    table.overwrite(rows(*existing_rows))
    with patch.object(joins, "BROADCAST_ROW_LIMIT", limit), shuffled_while_writing(
        "value"
    ) as shuffle_counts:
        upsert(table, rows(*updates), ["key"])
    assert sum(shuffle_counts) == shuffled
    assert to_sorted_tuples(table.read()) == sorted(
        {row[1]: row for row in existing_rows + updates}.values()
    )
