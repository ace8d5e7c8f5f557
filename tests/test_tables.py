from pathlib import Path

import pytest
from pyspark.sql.functions import current_timestamp, lit, unix_micros

from lotflow.schemas import CHANGE_COLUMN, LONG, REMOVED, TEXT, schema
from lotflow.settings import MAX_UNMERGED_WRITES
from lotflow.sources.files import names_in
from lotflow.sources.scratch import materialise
from lotflow.sources.tables import KeyedTable, Step, Table
from tests.support import make_df, setting, collect_tuples

SCHEMA = schema(key=TEXT, value=LONG)


@pytest.fixture
def rows(spark):
    return lambda **values: make_df(
        spark, [{"key": key, "value": value} for key, value in values.items()], SCHEMA
    )


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path), SCHEMA)


@pytest.fixture
def keyed(spark, tmp_path) -> KeyedTable:
    return KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])


def list_superseded_folders(table: Table) -> list[str]:
    return [path for path in table.superseded_paths() if Path(path).is_dir()]


def test_missing_table_reads_as_empty(table):
    assert (table.version(), table.read().columns, collect_tuples(table.read())) == (
        0,
        ["key", "value"],
        [],
    )


def test_append_is_idempotent_per_step(table, rows):
    step = Step("nightly load/7+ü", 3)
    table.append(rows(a=1))
    table.append(rows(b=2), step)
    table.append(rows(b=99), step)
    assert collect_tuples(table.read()) == [("a", 1), ("b", 2)]
    assert collect_tuples(table.written_by(step)) == [("b", 2)]
    assert collect_tuples(table.read(table.version_before(step))) == [("a", 1)]


def test_append_stays_idempotent_after_marker_cleanup(table, rows):
    for batch_id in range(3):
        table.append(rows(a=batch_id), Step("stream", batch_id))
    table.compact()
    markers = [Path(path) for path in table.superseded_paths() if Path(path).is_file()]
    assert len(markers) == 2
    for marker in markers:
        marker.unlink()
    table.append(rows(a=0), Step("stream", 0))
    assert (table.version(), collect_tuples(table.read())) == (
        4,
        [("a", 0), ("a", 1), ("a", 2)],
    )


def test_append_rejects_missing_column(table, rows):
    with pytest.raises(ValueError, match="value"):
        table.append(rows(a=1).drop("value"))


def test_read_ignores_uncommitted_files(table, rows, monkeypatch):
    def fail_create_marker(*args):
        raise OSError("interrupted")

    table.append(rows(a=1))
    with monkeypatch.context() as patch:
        patch.setattr("lotflow.sources.tables.create_marker", fail_create_marker)
        for write in (lambda: table.append(rows(b=2), Step("load")), table.compact):
            with pytest.raises(OSError):
                write()
    assert collect_tuples(table.read()) == [("a", 1)]
    table.append(rows(b=2), Step("load"))
    assert collect_tuples(table.read()) == [("a", 1), ("b", 2)]
    table.compact()
    assert len(list_superseded_folders(table)) == 4


def test_rewrite_is_not_committed_when_verification_fails(table, rows):
    table.append(rows(a=1))
    nondeterministic_df = table.read().withColumn(
        "value", unix_micros(current_timestamp())
    )
    with pytest.raises(RuntimeError, match="differs"):
        table.rewrite(nondeterministic_df, covers=1, verify=True)
    assert collect_tuples(table.read()) == [("a", 1)]


def test_compaction_preserves_concurrent_appends(table, rows):
    table.append(rows(a=1))
    table.append(rows(b=2))
    snapshot_df = table.read(2)
    table.append(rows(c=3))
    table.rewrite(snapshot_df, covers=2, partition_by=["key"])
    assert collect_tuples(table.read()) == [("a", 1), ("b", 2), ("c", 3)]
    assert collect_tuples(table.appended(after=1, through=table.version())) == [
        ("b", 2),
        ("c", 3),
    ]
    assert len(list_superseded_folders(table)) == 2


def test_adopted_table_is_not_copied_or_listed_for_cleanup(
    table, rows, tmp_path_factory
):
    external_path = str(tmp_path_factory.mktemp("old") / "table")
    rows(a=1).write.partitionBy("key").parquet(external_path)
    for _ in range(2):
        table.adopt(external_path, Step("import"))
    assert all(external_path in file for file in table.read().inputFiles())
    table.append(rows(b=2))
    table.compact()
    assert collect_tuples(table.read()) == [("a", 1), ("b", 2)]
    assert all(path.startswith(table.path) for path in table.superseded_paths())


def test_append_is_not_committed_on_concurrent_write_conflict(
    spark, table, rows, monkeypatch
):
    def inject_concurrent_write(df, version):
        Table(spark, table.path, SCHEMA).append(rows(other=1))
        return df

    monkeypatch.setattr(table, "_as_stored", inject_concurrent_write)
    with pytest.raises(RuntimeError, match="another job"):
        table.append(rows(a=1))
    assert collect_tuples(table.read()) == [("other", 1)]


def test_upsert_keeps_latest_write_per_key(keyed, rows):
    keyed.upsert(rows(a=1, b=2, c=3))
    keyed.upsert(rows(b=20, d=4))
    keyed.upsert(rows(a=0, d=0).withColumn(CHANGE_COLUMN, lit(REMOVED)))
    keyed.upsert(rows(d=40))
    assert collect_tuples(keyed.read()) == [("b", 20), ("c", 3), ("d", 40)]


def test_keyed_table_auto_compacts_and_retains_old_files(spark, keyed, rows):
    with setting(spark, MAX_UNMERGED_WRITES.key, 2):
        for batch_id in range(3):
            keyed.upsert(rows(a=batch_id, **{f"k{batch_id}": 0}), Step("job", batch_id))
    assert collect_tuples(keyed.read()) == [("a", 2), ("k0", 0), ("k1", 0), ("k2", 0)]
    assert len({Path(file).parent for file in keyed.read().inputFiles()}) == 1
    assert collect_tuples(keyed.read(1)) == [("a", 0), ("k0", 0)]
    keyed.upsert(rows(a=9))
    assert collect_tuples(keyed.read())[0] == ("a", 9)


def test_materialise_writes_to_shared_checkpoint_dir(spark, rows, tmp_path):
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(str(tmp_path))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialise(rows(a=1), "test").inputFiles()
    )


def test_commit_listing_is_cached_and_refreshed_only_on_commit(
    table, rows, monkeypatch
):
    list_calls = []
    monkeypatch.setattr(
        "lotflow.sources.tables.names_in",
        lambda *args: list_calls.append(args) or names_in(*args),
    )
    with table.listed_once():
        for _ in range(2):
            table.append(rows(a=1), Step("load"))
        assert (table.version(), collect_tuples(table.read()), len(list_calls)) == (
            1,
            [("a", 1)],
            2,
        )
    assert (table.version(), len(list_calls)) == (1, 3)
