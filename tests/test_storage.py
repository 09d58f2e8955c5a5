from pathlib import Path
from types import SimpleNamespace

import pytest

from stayline import OutputFolder
from stayline.schema import OFFSET, STAY_ID, series_columns
from stayline.session import run_concurrently
from stayline.sources import filesystem, table_store
from stayline.sources.scratch import (
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)
from stayline.sources.table_store import (
    KeyedTable,
    MinutesTable,
    StayTable,
    Table,
    TableStore,
)
from stayline.sources.versions import VersionedFolder
from tests.records import INFINITY, make_dataframe, to_sorted_tuples

COLUMNS = {STAY_ID: "bigint", "name": "string", "value": "double"}


def test_csv_round_trip_preserves_values(spark):
    names = [
        None,
        " padded ",
        'a, "b"',
        "back\\",
        '\\"',
        "two\nlines",
        "cr\r",
        "crlf\r\n",
        "#",
        "NA",
    ]
    values = [None, INFINITY, -INFINITY, 0.1 + 0.2, 5e-324, 1e300]
    df = make_dataframe(
        spark, COLUMNS, [(2**62, name, value) for name in names for value in values]
    )
    assert to_sorted_tuples(
        OutputFolder(spark).write_csv("table", df)
    ) == to_sorted_tuples(df)


def test_empty_string_is_null_in_outputs_as_in_inputs(spark):
    written_df = OutputFolder(spark).write_csv(
        "table", make_dataframe(spark, COLUMNS, [(1, "", 0.0)])
    )
    assert to_sorted_tuples(written_df) == [(1, None, 0)]


def test_run_replaces_all_tables_atomically(spark, tmp_path):
    output = OutputFolder(spark, tmp_path)

    def publish(run_number, table_names, should_fail=False, **options):
        with output.new_run(**options) as writer:
            for name in table_names:
                writer.write_csv(name, make_dataframe(spark, COLUMNS, [(run_number,)]))
            if should_fail:
                raise InterruptedError

    def read_run_numbers():
        tables = OutputFolder(spark, tmp_path).current()
        return {
            name: tables.read_csv(name, COLUMNS).first()[STAY_ID]
            for name in tables.paths
        }

    with pytest.raises(FileNotFoundError):
        output.current().path("a")
    publish(1, "abc")
    with pytest.raises(InterruptedError):
        publish(2, "ab", should_fail=True)
    assert read_run_numbers() == {"a": 1, "b": 1, "c": 1}
    publish(3, "ab")
    assert read_run_numbers() == {"a": 3, "b": 3}
    publish(4, "bd", keep_others=True)
    assert read_run_numbers() == {"a": 3, "b": 4, "d": 4}
    assert Path(output.current().path("a")) == tmp_path / "v000003" / "a"


def test_many_versions_are_listed_newest_first(spark, tmp_path):
    (tmp_path / "various").mkdir()
    folder = VersionedFolder(spark, str(tmp_path))
    for number in range(1, 41):
        with folder.new_version(f"run.{number}"):
            pass
    versions = [(version.number, version.label) for version in folder.published()]
    assert versions == [(number, f"run.{number}") for number in range(40, 0, -1)]


def test_commits_are_atomic_and_compaction_preserves_data(spark, tmp_path, monkeypatch):
    log_table = Table("log", COLUMNS)
    keyed_table = KeyedTable("by_key", COLUMNS, (STAY_ID, "name"))
    stay_table = StayTable("by_stay", COLUMNS, by_stay=True)
    store = TableStore(spark, str(tmp_path), [log_table, keyed_table, stay_table])
    assert to_sorted_tuples(store.read(log_table)) == []

    old_rows = [(1, None, 1.0), (1, "a", 1.0), (2, "a", 1.0), (3, "a", 1.0)]
    new_rows = [(1, None, 2.0)]
    for label, rows in {"old": old_rows, "new": new_rows}.items():
        with store.commit(label) as commit:
            written_df = commit.write(log_table, make_dataframe(spark, COLUMNS, rows))
            commit.write(keyed_table, written_df)
            commit.write(
                stay_table, written_df, clear=make_dataframe(spark, COLUMNS, [(2,)])
            )
    with pytest.raises(InterruptedError), store.commit("stopped") as commit:
        commit.write(log_table, make_dataframe(spark, COLUMNS, old_rows))
        raise InterruptedError

    expected = [
        [old_rows[0], *new_rows, *old_rows[1:]],
        [*new_rows, *old_rows[1:]],
        [*new_rows, old_rows[3]],
    ]
    assert [to_sorted_tuples(store.read(table)) for table in store.tables] == expected
    assert to_sorted_tuples(
        store.read(stay_table, make_dataframe(spark, COLUMNS, [(2,), (3,)]))
    ) == [old_rows[3]]
    assert (
        to_sorted_tuples(store.read(log_table, make_dataframe(spark, COLUMNS, [])))
        == []
    )

    monkeypatch.setattr(table_store, "COMMITS_BEFORE_COMPACTION", 2)
    store.compact()
    assert [to_sorted_tuples(store.read(table)) for table in store.tables] == expected
    assert (len(store.segments()), store.last_label()) == (1, "new")


def test_reads_prune_files_by_stay_and_compaction_rewrites_only_small_commits(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(table_store, "COMMITS_BEFORE_COMPACTION", 2)
    monkeypatch.setattr(table_store, "SMALL_COMMIT_BYTES", 0)
    minutes_table = MinutesTable("minutes", series_columns(["ph"]))
    store = TableStore(spark, f"{tmp_path}/a store", [minutes_table])
    history_df = spark.range(50_000).selectExpr(
        f"id % 1000 AS {STAY_ID}", f"id div 1000 AS {OFFSET}", "rand(0) AS ph"
    )
    boundary_stays_df = make_dataframe(
        spark, minutes_table.columns, [(0, 77, 7.0), (999, 77, 7.0)]
    )
    for df in (history_df, boundary_stays_df, boundary_stays_df):
        with store.commit() as commit:
            commit.write(minutes_table, df)

    pruned_df = store.read(minutes_table, boundary_stays_df)
    assert pruned_df.count() == 2 * (50 + 2)
    assert (
        sum("v000001" in path for path in store.read(minutes_table).inputFiles()) == 8
    )
    assert sum("v000001" in path for path in pruned_df.inputFiles()) <= 2

    store.compact()
    assert [segment[:2] for segment in store.segments()] == [(2, 3), (1, 1)]
    assert store.read(minutes_table, boundary_stays_df).count() == 2 * (50 + 1)


def session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert get_shared_folder(session("yarn", "hdfs:///shared")) == "hdfs:///shared"
    assert get_shared_folder(session("local[2]", None)).startswith("file://")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session("yarn", None))


def test_scratch_scope_removes_only_its_own_folders(spark):
    before_scope = create_scratch_folder(spark, "test")
    with scratch_scope():
        (in_scope,) = run_concurrently(
            spark, lambda: create_scratch_folder(spark, "test")
        )
    after_scope = create_scratch_folder(spark, "test")
    assert [
        filesystem.exists(spark, path) for path in (before_scope, in_scope, after_scope)
    ] == [True, False, True]
