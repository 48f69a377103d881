"""Read and write relational database tables over parallel JDBC connections.

Rows are always written to a staging table first, then copied to the target within the database in one transaction.
Readers therefore never see a partial write, and task retries do not create duplicates.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from typing import Self
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from cardsieve.schemas import MAX_TEXT_LENGTH
from cardsieve.sources.scratch import materialize, is_local_session

SETTINGS_PREFIX = "spark.cardsieve.jdbc."
URL_SETTING = f"{SETTINGS_PREFIX}url"

# SQLSTATE codes for "table not found" in Derby, MySQL, PostgreSQL, Db2 and SQL Server.
_TABLE_NOT_FOUND_SQLSTATES = {"42X05", "42S02", "42P01", "42704", "S0002"}


@dataclass(frozen=True)
class Database:
    """A JDBC URL and options such as `user`, `password` and `driver`, all excluded from the repr."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> Self:
        """Build a `Database` from the config keys `spark.cardsieve.jdbc.url`, `.user`, `.password` and so on.

        A local session without a URL falls back to a new in-memory Derby database, visible only to its own process.
        """
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        num_connections = int(options.pop("connections", cls.connections))
        if url := options.pop("url", None):
            return cls(url, options, num_connections)
        if not is_local_session(spark):
            raise RuntimeError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        # Derby would otherwise write its log into the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(
            f"jdbc:derby:memory:cardsieve_{uuid4().hex};create=true",
            options,
            num_connections,
        )

    def load_once(
        self,
        df: DataFrame,
        table: str,
        key_cols: Sequence[str],
        required_cols: Sequence[str] = (),
    ) -> bool:
        """Create and populate `table` if it does not exist, and return whether it was created.

        The table has the columns of `df`, a primary key on `key_cols`, NOT NULL constraints on `required_cols`, and
        bounded-length strings. It is loaded under a temporary name and renamed once complete.
        """
        with self._connect(df.sparkSession) as conn:
            if conn.columns(table):
                return False
            temp_table = _generate_table_name()
            constraints = dict.fromkeys([*key_cols, *required_cols], "NOT NULL")
            col_defs = [
                f"{conn.quote(column.name)} {conn.type_of(column)} {constraints.get(column.name, '')}"
                for column in df.schema
            ]
            with self._staged(df, conn) as staging_query:
                conn.run(
                    f"CREATE TABLE {temp_table} ({', '.join(col_defs)}, PRIMARY KEY ({conn.quote(*key_cols)}))"
                )
                try:
                    conn.run(
                        f"INSERT INTO {temp_table} {staging_query}",
                        conn.renaming(temp_table, table),
                    )
                except Exception:
                    conn.run(f"DROP TABLE {temp_table}")
                    raise
            return True

    def append(self, df: DataFrame, table: str, key_cols: Sequence[str]) -> int:
        """Insert rows whose key is not yet in `table` and return the count. The anti-join runs in the database."""
        with self._connect(df.sparkSession) as conn, self._staged(
            df, conn
        ) as staging_query:
            target_cols = {
                name.lower(): conn.quote(name) for name in conn.columns(table)
            }
            if not target_cols:
                raise LookupError(f"there is no table {table}")
            insert_cols = ", ".join(target_cols[name.lower()] for name in df.columns)
            key_match = " AND ".join(
                f"held.{target_cols[name.lower()]} = staged.{conn.quote(name)}"
                for name in key_cols
            )
            is_new = f"NOT EXISTS (SELECT 1 FROM {table} held WHERE {key_match})"
            return conn.run(
                f"INSERT INTO {table} ({insert_cols}) {staging_query} WHERE {is_new}"
            )

    def write(
        self,
        df: DataFrame,
        table: str,
        key_cols: Sequence[str],
        required_cols: Sequence[str] = (),
    ) -> None:
        """Create `table` with `load_once`, or atomically overwrite its rows if its columns and types match `df`."""
        if self.load_once(df, table, key_cols, required_cols):
            return
        with self._connect(df.sparkSession) as conn:
            if self._load(df.sparkSession, table).dtypes != df.dtypes:
                raise PermissionError(
                    f"the table {table} was made by another program and is not replaced"
                )
            with self._staged(df, conn) as staging_query:
                conn.run(f"DELETE FROM {table}", f"INSERT INTO {table} {staging_query}")

    def read(
        self,
        spark: SparkSession,
        table: str,
        key_cols: Sequence[str],
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read and materialize `table` so that downstream steps do not query the database again.

        If `schema` is given, only its columns are selected, cast to its types. The read is partitioned across
        connections on all integer key columns, so a high-volume account does not cause skew. In a table without a
        primary key, exact duplicates are dropped, and conflicting rows with the same key raise `ValueError`.
        """
        key_fields = [
            column
            for column in self._load(spark, table).schema
            if column.name.lower() in key_cols
        ]
        integer_cols = [
            column.name
            for column in key_fields
            if isinstance(column.dataType, IntegralType)
        ]
        with self._connect(spark) as conn:
            mod_exprs = [
                f"ABS(MOD(COALESCE({conn.quote(name)}, 0), {self.connections}))"
                for name in integer_cols
            ]
        predicates = [
            f"MOD({' + '.join(mod_exprs) or 0}, {self.connections}) = {n}"
            for n in range(self.connections)
        ]
        df = self._load(spark, table, predicates)
        if schema:
            df = df.select(
                *(
                    F.col(column.name).cast(column.dataType).alias(column.name)
                    for column in schema
                )
            )
        df = materialize(df)
        if not _count_duplicate_keys(df, key_cols):
            return df
        df = materialize(df.distinct())
        if conflict_count := _count_duplicate_keys(df, key_cols):
            raise ValueError(
                f"{conflict_count} keys of the table {table} have rows that differ"
            )
        return df

    def _connect(self, spark: SparkSession) -> closing["_Connection"]:
        return closing(_Connection(spark, self.url, self.options))

    @contextmanager
    def _staged(self, df: DataFrame, conn: "_Connection") -> Iterator[str]:
        """Write `df` to a staging table and yield a query for its distinct rows.

        The table is aliased as `staged` in the query and dropped on exit.
        """
        staging_table = _generate_table_name()
        options = {"batchsize": "10000", **self.options}
        try:
            df.repartition(self.connections).write.jdbc(
                self.url, staging_table, properties=options
            )
            yield f"SELECT DISTINCT {', '.join(map(conn.comparable, df.schema))} FROM {staging_table} staged"
        finally:
            if conn.columns(staging_table):
                conn.run(f"DROP TABLE {staging_table}")

    def _load(
        self, spark: SparkSession, table: str, predicates: list[str] | None = None
    ) -> DataFrame:
        options = {"fetchsize": "10000", "preferTimestampNTZ": "true", **self.options}
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )


class _Connection:
    """A single JDBC connection for running SQL statements, using Spark's dialect for the URL."""

    def __init__(
        self, spark: SparkSession, url: str, options: Mapping[str, str]
    ) -> None:
        self._spark_sql = spark._jvm.org.apache.spark.sql
        self._is_derby = url.startswith("jdbc:derby:")
        self._dialect = self._spark_sql.jdbc.JdbcDialects.get(url)
        scala_options = spark._jvm.PythonUtils.toScalaMap(dict(options))
        jdbc_options = self._spark_sql.execution.datasources.jdbc.JDBCOptions(
            url, "unused", scala_options
        )
        self._connection = self._dialect.createConnectionFactory(jdbc_options).apply(-1)
        self._connection.setAutoCommit(False)

    def close(self) -> None:
        self._connection.close()

    def run(self, *statements: str) -> int:
        """Run the statements in one transaction and return the number of rows affected by the last one."""
        with closing(self._connection.createStatement()) as cursor:
            try:
                row_counts = [
                    cursor.executeLargeUpdate(statement) for statement in statements
                ]
                self._connection.commit()
            finally:
                self._connection.rollback()
        return row_counts[-1]

    def columns(self, table: str) -> list[str]:
        """Return the column names of `table`, or an empty list if it does not exist. Other errors propagate."""
        with closing(self._connection.createStatement()) as cursor:
            try:
                metadata = cursor.executeQuery(
                    f"SELECT * FROM {table} WHERE 1 = 0"
                ).getMetaData()
                return [
                    metadata.getColumnName(index + 1)
                    for index in range(metadata.getColumnCount())
                ]
            except Py4JJavaError as error:
                cause = error.java_exception
                if (
                    "getSQLState" in dir(cause)
                    and cause.getSQLState() in _TABLE_NOT_FOUND_SQLSTATES
                ):
                    return []
                raise
            finally:
                self._connection.rollback()

    def quote(self, *names: str) -> str:
        return ", ".join(map(self._dialect.quoteIdentifier, names))

    def renaming(self, table: str, new_name: str) -> str:
        return (
            f"RENAME TABLE {table} TO {new_name}"
            if self._is_derby
            else f"ALTER TABLE {table} RENAME TO {new_name}"
        )

    def type_of(self, column: StructField) -> str:
        if isinstance(column.dataType, StringType):
            # Some databases count a character outside the Basic Multilingual Plane, such as an emoji, as two.
            return f"VARCHAR({2 * MAX_TEXT_LENGTH})"
        jvm_type = self._spark_sql.types.DataType.fromJson(column.dataType.json())
        jdbc_utils = self._spark_sql.execution.datasources.jdbc.JdbcUtils
        return jdbc_utils.getJdbcType(jvm_type, self._dialect).databaseTypeDefinition()

    def comparable(self, column: StructField) -> str:
        """Return a comparable SQL expression for a staging column.

        Spark writes strings to Derby as CLOBs, which cannot be compared, so they are cast to VARCHAR.
        """
        needs_cast = self._is_derby and isinstance(column.dataType, StringType)
        return (
            f"CAST({self.quote(column.name)} AS VARCHAR(32672))"
            if needs_cast
            else self.quote(column.name)
        )


def _generate_table_name() -> str:
    return f"cardsieve_{uuid4().hex[:16]}"


def _count_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> int:
    return (
        df.groupBy(*key_cols)
        .agg(F.count("*").alias("_rows"))
        .where("_rows > 1")
        .count()
    )


@contextmanager
def using_database(
    spark: SparkSession, given: Database | None = None
) -> Iterator[Database]:
    """Yield `given`, defaulting to the session's database. An in-memory database created here is dropped on exit."""
    is_temporary = given is None and not spark.conf.get(URL_SETTING, None)
    database = given or Database.from_session(spark)
    try:
        yield database
    finally:
        if is_temporary:
            # Derby reports a successful drop as an exception.
            with suppress(Py4JJavaError):
                spark._jvm.java.sql.DriverManager.getConnection(
                    database.url.replace(";create=", ";drop=")
                )
