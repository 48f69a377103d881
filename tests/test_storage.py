"""Tests for tables, reports, databases and scratch space."""

from contextlib import closing
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardsieve.schemas import TRANSACTION_KEY
from cardsieve.session import run_concurrently
from cardsieve.sources import files, scratch
from cardsieve.sources.database import SETTINGS_PREFIX, Database, using_database
from cardsieve.sources.reports import preview_report, read_report, write_report
from cardsieve.sources.tables import (
    AppendTable,
    KeyedTable,
    MonthlyTable,
    SnapshotTable,
    publish,
)
from tests.support import debit, create_df, settings, transactions, values

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def make_failing_df(spark):
    return spark.range(1).select(F.raise_error(F.lit("lost")).cast("long").alias("id"))


def make_fake_cluster_session(**conf: str) -> SimpleNamespace:
    """Return a minimal SparkSession stub with a YARN master."""
    return SimpleNamespace(
        conf=SimpleNamespace(get=conf.get, getAll=conf),
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_append_is_idempotent_per_label_and_read_before_excludes_later_commits(
    spark, tmp_path
):
    table = AppendTable(spark, str(tmp_path / "odd [name]"))
    for start, label in ((0, "a"), (1, "b"), (7, "b"), (2, "c")):
        table.append(spark.range(start, start + 1), label)
    reopened = AppendTable(spark, table.path)
    assert values(reopened.read(), "id") == [0, 1, 2]
    assert values(reopened.read(before="b"), "id") == [0]
    with pytest.raises(ValueError, match="label"):
        table.append(spark.range(1), "../elsewhere")


def test_history_is_read_in_place_with_nulls_for_missing_columns(spark, tmp_path):
    table = AppendTable(
        spark,
        str(tmp_path),
        StructType.fromDDL("id long, note string"),
        history=spark.range(2),
    )
    assert not table.load_once(lambda: spark.range(9))
    assert not list(tmp_path.iterdir())
    for label in "ab":
        table.append(create_df(spark, "id long, note string", [(5, label)]), label)
    assert values(table.read(before="b")) == [(0, None), (1, None), (5, "a")]
    assert [table.labels_since(known) for known in ([], ["a", "other"], ["b"])] == [
        ["initial", "a", "b"],
        ["b"],
        [],
    ]
    assert table.written().isEmpty()


def test_publish_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        publish(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_commit_without_success_marker_is_not_treated_as_loaded(spark, tmp_path):
    writer = spark.range(9).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(f"{tmp_path}/commit=000000001-initial")
    table = AppendTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    assert [
        table.load_once(lambda: spark.range(2)),
        table.load_once(lambda: spark.range(5)),
    ] == [True, False]
    assert values(table.read(), "id") == [0, 1]


def test_failed_replace_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(spark.range(1), "old")
    with pytest.raises(SparkRuntimeException):
        table.replace(make_failing_df(spark), "new")
    assert values(table.read(), "id") == [0]
    table.replace(spark.range(5, 6), "new")
    assert values(table.read(), "id") == [5]


def test_rewrite_overwrites_or_clears_only_specified_partitions(spark, tmp_path):
    schema = StructType.fromDDL("id int, post_date date")
    table = MonthlyTable(spark, str(tmp_path), schema)
    table.load_once(
        lambda: create_df(spark, schema, [(1, JANUARY), (2, FEBRUARY), (3, None)])
    )
    table.rewrite([FEBRUARY, None], create_df(spark, schema, [(3, FEBRUARY)]), "move")
    df = MonthlyTable(spark, str(tmp_path), schema).read()
    assert values(df) == [(1, JANUARY), (3, FEBRUARY)]
    assert ["initial" in path for path in sorted(df.inputFiles())] == [True, False]
    table.append(create_df(spark, schema, [(4, None)]), "later")
    assert values(table.read_months([None, JANUARY]), "id") == [1, 4]
    assert values(spark.sql(table.statement(["id"])), "id") == [1, 3, 4]


def test_upserts_write_deltas_until_compaction_supersedes_old_commits(
    spark, tmp_path, monkeypatch
):
    def make_df(*rows):
        return create_df(spark, "id int, note string", list(rows))

    monkeypatch.setattr(KeyedTable, "MAX_UPDATES", 2)
    make_df((1, "old"), (2, "old"), (3, "old")).write.parquet(
        f"{tmp_path}/commit=000000001-earlier-run"
    )
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.update(make_df((1, "a"), (4, "a")), "a")
    table.update(
        make_df((1, "b")), "b", removed=make_df((1, None), (2, None), (4, None))
    )
    assert table.written("a").count() == 2
    assert (
        values(table.read())
        == values(spark.sql(table.statement(["id", "note"])))
        == [(1, "b"), (3, "old")]
    )
    assert values(table.rows_of(make_df((2, None), (4, None)), before="b")) == [
        (2, "old"),
        (4, "a"),
    ]

    for label in "cdd":
        table.update(make_df((5, label)), label)
    assert values(table.read()) == [(1, "b"), (3, "old"), (5, "d")]
    assert table.labels() == ["earlier-run", "c", "d"]
    assert table.superseded() == [f"{tmp_path}/commit=000000001-earlier-run"]


@pytest.mark.parametrize("mode", ["replace", "append"])
def test_failed_write_leaves_existing_report_unchanged(spark, tmp_path, mode):
    def snapshot_files() -> dict:
        return {
            path: path.is_file() and path.read_bytes() for path in tmp_path.rglob("*")
        }

    write_report(spark.range(3), str(tmp_path / "report"))
    before = snapshot_files()
    with pytest.raises(SparkRuntimeException):
        write_report(make_failing_df(spark), str(tmp_path / "report"), mode=mode)
    assert snapshot_files() == before


def test_report_cells_are_padded_and_never_truncated(spark, tmp_path):
    rows = [("é🛒", Decimal("1234.5")), ("x" * 35, None), ('\t"\\', Decimal(0))]
    write_report(
        create_df(spark, "text string, amount decimal(10,2)", rows),
        str(tmp_path),
        ["Text", "The Amount"],
    )
    cells = [
        ("Text", "The Amount"),
        ("é🛒", "1234.50"),
        ("x" * 35, "NULL"),
        ('\t"\\', "0.00"),
    ]
    report_text = "".join(
        part.read_text(encoding="utf-8") for part in sorted(tmp_path.glob("part-*"))
    )
    assert report_text == "".join(
        f"{text:<30} {amount:<30} \n" for text, amount in cells
    )


def test_newline_in_report_cell_is_replaced_with_space(spark, tmp_path):
    write_report(
        create_df(spark, "note string", [("two\nlines",)]), str(tmp_path), width=10
    )
    assert values(read_report(spark, str(tmp_path))) == [
        (1, "note       "),
        (2, "two lines  "),
    ]


def test_report_preserves_order_across_part_files_and_appends_and_is_fully_overwritten(
    spark, tmp_path
):
    def read_lines() -> list[str]:
        return [line.strip() for _, line in values(read_report(spark, str(tmp_path)))]

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        write_report(
            spark.range(200).orderBy(F.desc("id")), str(tmp_path), mode="append"
        )
    write_report(spark.range(500, 502), str(tmp_path), mode="append")
    assert len(list(tmp_path.glob("part-*"))) > 2
    assert read_lines() == ["id", *map(str, range(199, -1, -1)), "500", "501"]
    assert preview_report(spark, str(tmp_path), 2).split() == ["id", "199", "198"]
    write_report(spark.range(0), str(tmp_path))
    assert read_lines() == ["id"]


def test_report_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        write_report(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_database_round_trip_preserves_values_and_deduplicates_retried_rows(spark):
    df = transactions(
        spark,
        [
            debit(
                "99999999.99",
                transaction_datetime=datetime(2024, 3, 10, 2, 30, 0, 5),
                merchant_name="🛒" * 255,
            ),
            debit(
                "-0.01",
                merchant_number="",
                merchant_name=None,
                merchant_state="H ",
                post_date=None,
            ),
        ],
    )
    database = Database.from_session(spark)
    database.write(transactions(spark, [debit(account=9)]), "sample", TRANSACTION_KEY)
    database.write(df.union(df), "sample", TRANSACTION_KEY)
    fetched_df = database.read(spark, "sample", TRANSACTION_KEY)
    assert (fetched_df.dtypes, values(fetched_df)) == (df.dtypes, values(df))


def execute(spark, database: Database, *statements: str) -> None:
    with closing(
        spark._jvm.java.sql.DriverManager.getConnection(database.url)
    ) as connection:
        for statement in statements:
            connection.createStatement().execute(statement)


def test_database_table_loads_once_appends_only_new_keys_and_enforces_constraints(
    spark,
):
    def make_df(*rows):
        return create_df(spark, "id long, note string", list(rows))

    database = Database.from_session(spark)
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.load_once(make_df((1, "a"), (1, "b")), "notes", ["id"])
    assert [
        database.load_once(make_df((1, note)), "notes", ["id"], ["note"])
        for note in "ab"
    ] == [True, False]
    assert [
        database.append(make_df((1, "c"), (-2, "c")), "notes", ["id"]) for _ in range(2)
    ] == [1, 0]
    for invalid_values in ("1, 'x'", "NULL, 'x'", "3, NULL", f"3, '{'x' * 600}'"):
        with pytest.raises(Py4JJavaError):
            execute(spark, database, f"INSERT INTO notes VALUES ({invalid_values})")
    with pytest.raises(Py4JJavaError):
        database.write(make_df((7, "d"), (8, None)), "notes", ["id"])
    assert values(database.read(spark, "notes", ["id"])) == [(-2, "c"), (1, "a")]


def test_read_without_primary_key_deduplicates_rows_and_raises_on_conflicts(spark):
    database = Database.from_session(spark)
    execute(spark, database, "CREATE TABLE theirs (id INT, n INT)")
    execute(spark, database, "INSERT INTO theirs VALUES (1, 5), (1, 5), (NULL, 6)")
    assert values(database.read(spark, "theirs", ["id"])) == [(None, 6), (1, 5)]
    execute(spark, database, "INSERT INTO theirs VALUES (1, 7)")
    with pytest.raises(ValueError, match="1 keys"):
        database.read(spark, "theirs", ["id"])


def test_existence_check_error_is_not_treated_as_missing_table(spark):
    with pytest.raises(Py4JJavaError, match="Schema 'ELSEWHERE' does not exist"):
        Database.from_session(spark).write(spark.range(1), "elsewhere.sample", ["id"])


def test_using_database_drops_only_its_own_temporary_database_on_exit(spark):
    with using_database(spark) as db:
        db.write(spark.range(2), "sample", ["id"])
        with using_database(spark, db), settings(
            spark, {f"{SETTINGS_PREFIX}url": db.url}
        ), using_database(spark):
            pass
        assert db.read(spark, "sample", ["id"]).count() == 2
    with pytest.raises(Exception, match="(?i)sample"):
        db.read(spark, "sample", ["id"])


def test_unreachable_database_raises_without_leaking_password(spark):
    # Dummy password used only in this test.
    jdbc_conf = {
        f"{SETTINGS_PREFIX}url": "jdbc:nothing:here",
        f"{SETTINGS_PREFIX}password": "open-sesame",
    }
    with settings(spark, jdbc_conf):
        database = Database.from_session(spark)
    with pytest.raises(Py4JJavaError) as exc_info:
        database.write(spark.range(1), "sample", ["id"])
    assert database.options == {"password": "open-sesame"}
    assert "open-sesame" not in f"{database!r} {exc_info.value}"


def test_cluster_session_does_not_fall_back_to_local_defaults():
    cluster_session = make_fake_cluster_session(
        **{"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch.new_folder(cluster_session, "rows").startswith(
        "hdfs:///shared/cardsieve-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_folder(make_fake_cluster_session(), "rows")
    with pytest.raises(RuntimeError, match="jdbc.url"):
        Database.from_session(make_fake_cluster_session())


def test_scratch_scope_cleans_up_only_its_own_directories(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scope(spark):
        inner_file = scratch.materialize(outer_df).inputFiles()[0]
    assert outer_df.count() == 3
    with pytest.raises(FileNotFoundError):
        files.require_exists(spark, inner_file)


def test_concurrent_steps_inherit_caller_scratch_scope(spark):
    with scratch.scope(spark):
        folders = [
            scratch.new_folder(spark, "own"),
            *run_concurrently(spark, partial(scratch.new_folder, spark), "ab"),
        ]
    assert len({Path(folder).parent for folder in folders}) == 1
    assert [Path(folder).name.split("-")[0] for folder in folders] == ["own", "a", "b"]
