"""Parquet tables with atomic, idempotent writes, so a job can be interrupted and retried at any point.

Every write goes to a new directory, `commit=<number>-<label>`, and is committed only once it has a
`_SUCCESS` marker. Readers never see partial writes, and no write modifies an earlier commit.
The label is the idempotency key of a unit of work, such as a delivery or a micro-batch. Writing a committed label
is a no-op, and `read(before=label)` returns the table as it was before that commit, so a job that writes several
tables can resume between any two of them. Each table supports only one writer at a time.

A run deletes only the superseded data that it wrote itself. `superseded()` lists the rest for a retention policy.
"""

import re
from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import date
from functools import partial, reduce
from itertools import takewhile
from operator import call
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardsieve.functions.clock import post_month
from cardsieve.operators.joins import bloom_semi_join
from cardsieve.operators.keys import last_per_key
from cardsieve.session import run_concurrently
from cardsieve.sources import files

INITIAL_LOAD = "initial"

Step = Callable[[], object]

_COMMIT_PATTERN = re.compile(r"commit=(\d+)-([\w.-]+)")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_HISTORY = "<history>"

# Commit directories created by this process.
_own_commits: set[str] = set()


def publish(df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> DataFrame:
    """Write a final result as plain Parquet to a new or empty directory, and read it back."""
    if files.find(df.sparkSession, path, "*"):
        raise FileExistsError(f"{path} is not empty")
    df.write.mode("append").partitionBy(*partition_by).parquet(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(files.literal(path))
        .select(*df.columns)
    )


def new_label() -> str:
    """Generate a unique label for a unit of work that is safe to repeat."""
    return uuid4().hex


class Table:
    """A directory of labelled commits. Subclasses define how the commits are combined on read.

    Columns of `schema` that are missing from a commit are read as null. `history` serves as the initial load and
    is read in place rather than copied. `after_write` is called after every completed write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        history: DataFrame | None = None,
        after_write: Callable[[], None] = lambda: None,
    ) -> None:
        self.spark = spark
        self.path = path
        self._schema = schema
        self._history = history
        self._after_write = after_write

    def exists(self, before: str | None = None) -> bool:
        """Return whether the table has any commit, optionally counting only those prior to the label `before`."""
        return bool(self._commits(before))

    def labels(self, before: str | None = None) -> list[str]:
        """Return the commit labels, oldest first, optionally only those prior to the label `before`."""
        return list(self._commits(before))

    def labels_since(
        self, processed: Iterable[str], before: str | None = None
    ) -> list[str]:
        """Return the labels after the last `processed` one: the commits a derived table has yet to process."""
        processed = set(processed)
        return list(
            takewhile(
                lambda label: label not in processed, reversed(self.labels(before))
            )
        )[::-1]

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current table, or the version prior to the commit labelled `before`."""
        commit_dirs = list(self._commits(before).values())
        if not commit_dirs:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return self._assemble(commit_dirs)

    def read_or_empty(self, before: str | None = None) -> DataFrame:
        """Like `read`, but return an empty DataFrame if the table has a schema and no commits."""
        return self.read(before) if self.exists(before) else self.written()

    def written(self, *labels: str) -> DataFrame:
        """Read the rows of the given commits. With no labels, return an empty DataFrame, which requires a schema."""
        if not labels:
            return self.spark.range(0).to(self._schema)
        commits = self._commits()
        return self._scan([commits[label] for label in labels])

    def load_once(self, build_df: Callable[[], DataFrame]) -> bool:
        """Run the initial load unless the table exists. Return whether the load ran."""
        if self.exists():
            return False
        self._commit(build_df(), INITIAL_LOAD)
        return True

    def write(self, df: DataFrame, label: str, *concurrent_steps: Step) -> DataFrame:
        """Commit `df`, once per label, and return the rows stored under that label.

        `concurrent_steps` run in parallel with the write, which is committed only after they have all finished.
        """
        return self._scan([self._commit(df, label, None, concurrent_steps)])

    def superseded(self, before: str | None = None) -> list[str]:
        """List the directories whose rows have been replaced, optionally only by commits prior to `before`."""
        return []

    def remove_superseded(self, before: str | None = None) -> None:
        """Delete the `superseded` directories written by this process. DataFrames that read them become invalid."""
        for directory in self.superseded(before):
            if {directory, directory.rpartition("/")[0]} & _own_commits:
                fs, hadoop_path = files.resolve(self.spark, directory)
                fs.delete(hadoop_path, True)
                _own_commits.discard(directory)

    def _assemble(self, commit_dirs: list[str]) -> DataFrame:
        return self._scan(commit_dirs)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write

    def _commits(self, before: str | None = None) -> dict[str, str]:
        """Map the label of each completed commit to its directory."""
        commits = {} if self._history is None else {INITIAL_LOAD: _HISTORY}
        for marker in files.find(self.spark, self.path, "commit=*/_SUCCESS"):
            match = _COMMIT_PATTERN.match(marker)
            if match[2] == before:
                break
            commits[match[2]] = f"{self.path}/{match[0]}"
        return commits

    def _commit(
        self,
        df: DataFrame,
        label: str,
        prepare: Callable[[str], None] | None = None,
        concurrent_steps: Sequence[Step] = (),
    ) -> str:
        """Run `prepare` on a new directory and write `df` to it, unless `label` is committed. Return the directory."""
        if not _COMMIT_PATTERN.fullmatch(f"commit=0-{label}"):
            raise ValueError(
                f"a label consists of letters, digits, '_', '.' and '-', unlike {label!r}"
            )
        if not (commit_dir := self._commits().get(label)):
            commit_ids = [
                int(_COMMIT_PATTERN.match(name)[1])
                for name in files.find(self.spark, self.path, "commit=*")
            ]
            commit_dir = (
                f"{self.path}/commit={max(commit_ids, default=0) + 1:09d}-{label}"
            )
            _own_commits.add(commit_dir)
            if prepare:
                prepare(commit_dir)
            else:
                self._schema = self._schema or df.schema
            writer = self._writer(df).option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
            )
            run_concurrently(
                self.spark,
                call,
                [partial(writer.mode("append").parquet, commit_dir), *concurrent_steps],
            )
            files.touch(self.spark, f"{commit_dir}/_SUCCESS")
        self._after_write()
        return commit_dir

    def _marked(self, marker_glob: str) -> set[str]:
        """Return the directories, across all commits, that contain a file matching `marker_glob`."""
        marker_paths = files.find(self.spark, self.path, f"commit=*/{marker_glob}")
        return {
            f"{self.path}/{marker_path.rpartition('/')[0]}"
            for marker_path in marker_paths
        }

    def _reader(self) -> DataFrameReader:
        """Build a reader, setting the schema when it is known to avoid a schema inference job."""
        reader = self.spark.read.option("recursiveFileLookup", True)
        return reader.schema(self._schema) if self._schema else reader

    def _select(self, directories: list[str], columns: Sequence[str]) -> str:
        """Build a SQL query that selects `columns` from the given directories."""
        if self._history is not None:
            raise ValueError(
                f"the history of {self.path} is not stored there, so no statement can read it"
            )
        if not directories:
            null_exprs = (
                f"CAST(NULL AS {self._schema[name].dataType.simpleString()}) AS {name}"
                for name in columns
            )
            return f"SELECT {', '.join(null_exprs)} WHERE false"
        subdirs = ",".join(
            directory.removeprefix(f"{self.path}/") for directory in directories
        )
        pattern = f"{files.literal(files.qualify_path(self.spark, self.path))}/{{{subdirs}}}".replace(
            "`", "``"
        )
        return f"SELECT {', '.join(columns)} FROM parquet.`{pattern}`"

    def _scan(self, directories: list[str]) -> DataFrame:
        dfs = (
            [self._history.to(self._schema or self._history.schema)]
            if _HISTORY in directories
            else []
        )
        if parquet_paths := [
            files.literal(directory)
            for directory in directories
            if directory != _HISTORY
        ]:
            dfs.append(self._reader().parquet(*parquet_paths))
        return reduce(DataFrame.unionByName, dfs)


class AppendTable(Table):
    """An append-only table, read as the union of all commits."""

    def append(self, df: DataFrame, label: str) -> DataFrame:
        """Append `df`, once per label, and return the rows stored under that label."""
        return self.write(df, label)


class SnapshotTable(Table):
    """A table that is fully overwritten by each commit. The previous snapshot remains readable."""

    def replace(self, df: DataFrame, label: str) -> DataFrame:
        """Overwrite the table with `df`, once per label, and return the rows stored under that label."""
        committed_df = self.write(df, label)
        self.remove_superseded(before=label)
        return committed_df

    def superseded(self, before: str | None = None) -> list[str]:
        commit_dirs = list(self._commits(before).values())
        return [
            commit_dir
            for commit_dir in commit_dirs[: self._base(commit_dirs)]
            if commit_dir != _HISTORY
        ]

    def _base(self, commit_dirs: list[str]) -> int:
        """Return the index of the latest commit that holds a full snapshot."""
        return len(commit_dirs) - 1

    def _assemble(self, commit_dirs: list[str]) -> DataFrame:
        return self._scan(commit_dirs[-1:])


class KeyedTable(SnapshotTable):
    """A merge-on-read table with one row per `key`. An update writes only the changed rows.

    Readers merge the updates into the latest snapshot. After `MAX_UPDATES` updates, the next one compacts the
    table into a new snapshot.
    """

    MAX_UPDATES = 32

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], **options
    ) -> None:
        super().__init__(spark, path, **options)
        self.key = list(key)

    def update(
        self, df: DataFrame, label: str, removed: DataFrame | None = None
    ) -> None:
        """Delete the keys in `removed`, then upsert `df`, once per label."""
        commit_dirs = list(self._commits(before=label).values())
        if not commit_dirs:
            self.replace(df, label)
            return
        update_seq = len(commit_dirs) - self._base(commit_dirs)
        # Upserts get an odd version, one higher than the tombstones of the same update.
        changes = df.withColumn("_version", F.lit(2 * update_seq + 1))
        if removed is not None:
            changes = changes.unionByName(
                removed.select(*self.key, F.lit(2 * update_seq).alias("_version")), True
            )
        if update_seq > self.MAX_UPDATES:
            self.replace(self._apply(self._assemble(commit_dirs), changes), label)
        else:
            self._commit(
                changes,
                label,
                lambda commit_dir: files.touch(self.spark, f"{commit_dir}/_UPDATE"),
            )
            self.remove_superseded(before=label)

    def rows_of(self, keys_df: DataFrame, before: str | None = None) -> DataFrame:
        """Return the rows that match `keys_df` on the key columns it contains, without shuffling the other rows."""
        join_keys = [name for name in self.key if name in keys_df.columns]
        commit_dirs = list(self._commits(before).values())
        return (
            self._assemble(
                commit_dirs, lambda df: bloom_semi_join(df, keys_df, join_keys)
            )
            if commit_dirs
            else self.written()
        )

    def statement(self, columns: Sequence[str]) -> str:
        """Build a Spark SQL query for the table's current rows."""
        commit_dirs = list(self._commits().values())
        base_index = self._base(commit_dirs)
        snapshot_sql = self._select(commit_dirs[base_index : base_index + 1], columns)
        if not commit_dirs[base_index + 1 :]:
            return snapshot_sql
        changes_sql = self._select(
            commit_dirs[base_index + 1 :], [*columns, "_version"]
        )
        key = ", ".join(self.key)
        return f"""
            SELECT {", ".join(columns)} FROM ({snapshot_sql}) ANTI JOIN ({changes_sql}) USING ({key})
            UNION ALL
            SELECT {", ".join(columns)} FROM (SELECT *, max(_version) OVER (PARTITION BY {key}) newest FROM ({changes_sql}))
            WHERE _version = newest AND _version % 2 = 1"""

    def _base(self, commit_dirs: list[str]) -> int:
        update_dirs = self._marked("_UPDATE")
        return max(
            (
                index
                for index, commit_dir in enumerate(commit_dirs)
                if commit_dir not in update_dirs
            ),
            default=0,
        )

    def _assemble(
        self,
        commit_dirs: list[str],
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        snapshot_dir, *update_dirs = commit_dirs[self._base(commit_dirs) :]
        snapshot = self._scan([snapshot_dir])
        if not update_dirs:
            return prefilter(snapshot)
        reader = self._reader().schema(
            StructType([*snapshot.schema]).add("_version", "integer")
        )
        return self._apply(
            prefilter(snapshot),
            prefilter(reader.parquet(*map(files.literal, update_dirs))),
        )

    def _apply(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        upserts = last_per_key(changes, self.key, ["_version"]).where(
            "_version % 2 = 1"
        )
        unchanged_df = snapshot.join(changes.select(*self.key), self.key, "left_anti")
        return unchanged_df.unionByName(upserts, allowMissingColumns=True).select(
            *snapshot.columns
        )


class MonthlyTable(AppendTable):
    """A table partitioned by the month of `post_date`. A commit appends rows or overwrites whole partitions.

    A rewrite also stores a change log of deleted and inserted rows, so derived tables can update incrementally.
    """

    _rows_per_file = 0

    def read_months(self, months: Collection[date | None]) -> DataFrame:
        """Read the given months, each identified by its first day. All other partitions are pruned."""
        return self._assemble(
            list(self._commits().values()), set(map(_partition_name, months))
        )

    def rewrite(
        self,
        months: Collection[date | None],
        df: DataFrame,
        label: str,
        changes: DataFrame | None = None,
        rows_per_file: int = 0,
    ) -> None:
        """Atomically overwrite the partitions for `months` with `df`. A month with no rows in `df` becomes empty.

        `changes` is the change log, with `sign` -1 for deleted rows and 1 for inserted rows.
        """

        def prepare_commit(commit_dir: str) -> None:
            (self.changes() if changes is None else changes).write.parquet(
                f"{commit_dir}/_changes/rows"
            )
            for month in months:
                files.touch(
                    self.spark, f"{commit_dir}/{_partition_name(month)}/_REPLACED"
                )

        if months:
            self._rows_per_file = rows_per_file
            self._commit(df, label, prepare_commit)

    def appends(self, labels: Iterable[str]) -> list[str]:
        """Return the `labels` that belong to appends rather than rewrites."""
        commits = self._commits()
        rewrite_dirs = self._marked("_changes")
        return [label for label in labels if commits[label] not in rewrite_dirs]

    def changes(self, *labels: str) -> DataFrame:
        """Return the change log of the given commits, with `sign` 1 for inserted rows and -1 for deleted rows."""
        commits = self._commits()
        append_labels = self.appends(labels)
        inserts = self.written(*append_labels).withColumn("sign", F.lit(1))
        log_paths = [
            files.literal(f"{commits[label]}/_changes/rows")
            for label in labels
            if label not in append_labels
        ]
        return (
            inserts.unionByName(
                self._reader().schema(inserts.schema).parquet(*log_paths)
            )
            if log_paths
            else inserts
        )

    def superseded(self, before: str | None = None) -> list[str]:
        return self._partitions(list(self._commits(before).values()))[1]

    def statement(self, columns: Sequence[str]) -> str:
        """Build a Spark SQL query for the table's current rows."""
        return self._select(
            self._partitions(list(self._commits().values()))[0], columns
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        with_month_df = (
            df if "post_month" in df.columns else df.select("*", post_month())
        )
        return with_month_df.write.partitionBy("post_month").option(
            "maxRecordsPerFile", self._rows_per_file
        )

    def _partitions(self, commit_dirs: list[str]) -> tuple[list[str], list[str]]:
        """Return the active and the superseded partition directories of the given commits."""
        committed = set(commit_dirs)
        overwrite_dirs = self._marked("post_month=*/_REPLACED")
        active_dirs = []
        superseded_dirs = []
        overwritten_partitions = set()
        for relative_path in reversed(
            files.find(self.spark, self.path, "commit=*/post_month=*")
        ):
            commit_dir, _, partition = (
                partition_dir := f"{self.path}/{relative_path}"
            ).rpartition("/")
            if commit_dir in committed:
                (
                    superseded_dirs
                    if partition in overwritten_partitions
                    else active_dirs
                ).append(partition_dir)
                overwritten_partitions |= (
                    {partition} if partition_dir in overwrite_dirs else set()
                )
        return active_dirs, superseded_dirs

    def _assemble(
        self, commit_dirs: list[str], partitions: set[str] | None = None
    ) -> DataFrame:
        overwrite_dirs = self._marked("post_month=*/_REPLACED")
        if partitions is None and not overwrite_dirs:
            return self._scan(commit_dirs)
        month_by_dir = {
            path: path.rpartition("/")[2] for path in self._partitions(commit_dirs)[0]
        }
        selected_dirs = [
            path
            for path, month in month_by_dir.items()
            if partitions is None or month in partitions
        ]
        df = self._scan(selected_dirs) if selected_dirs else self.written()
        if _HISTORY not in commit_dirs:
            return df
        month = F.concat(
            F.lit("post_month="),
            F.coalesce(post_month().cast("string"), F.lit(_NULL_PARTITION)),
        )
        history = self._scan([_HISTORY]).where(
            ~month.isin(
                [month_by_dir[path] for path in overwrite_dirs & month_by_dir.keys()]
            )
        )
        return df.unionByName(
            history if partitions is None else history.where(month.isin(partitions))
        )


def _partition_name(month: date | None) -> str:
    return f"post_month={month or _NULL_PARTITION}"
