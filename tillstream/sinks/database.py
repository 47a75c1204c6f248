"""Serving tables backed by a JDBC database or, as a fallback, a Parquet folder.

Writes are atomic for both backends. Readers see the table either before or after a load,
and a failed load leaves it unchanged.
"""

import uuid
import warnings
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, col, count

from tillstream import filesystem
from tillstream.functions.text import null_to_empty
from tillstream.plans.scratch import runs_in_one_process, scratch_path
from tillstream.sinks.folders import VersionedFolder

JDBC_URL_SETTING = "spark.tillstream.jdbcUrl"
_STAGING_ATTEMPTS = 3
_FETCH_ROWS = 10_000
# SQLSTATE codes, in order: PostgreSQL missing table, Derby missing table, Derby missing schema.
_TABLE_NOT_FOUND_SQLSTATES = ("42P01", "42X05", "42Y07")


@dataclass(frozen=True)
class JdbcTable:
    """A table in PostgreSQL or Derby, both of which can rename tables inside a transaction.

    `properties` holds the credentials and any other JDBC options. `connections` limits the number
    of tasks that access the database concurrently. With `truncate`, overwriting the table preserves
    its definition, indexes and grants, at the cost of an extra copy of the rows inside the database.
    """

    url: str = field(repr=False)
    name: str = "report"
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 10_000
    truncate: bool = False

    @property
    def _receipts_name(self) -> str:
        return f"{self.name}_receipts"

    def replace(self, df: DataFrame, receipts: DataFrame | None = None) -> None:
        """Overwrite the table with `df` and replace its load receipts, clearing them if none are given."""
        spark = df.sparkSession
        with ExitStack() as stack:
            staging_table = stack.enter_context(self._staged(df))
            if self.truncate and self._exists(spark, self.name):
                statements = [
                    f"DELETE FROM {self.name}",
                    _build_insert_sql(staging_table, self.name, df),
                ]
            else:
                statements = [
                    *self._drop(spark, self.name),
                    self._rename(staging_table, self.name),
                ]
            statements += self._drop(spark, self._receipts_name)
            if receipts is not None:
                statements.append(
                    self._rename(
                        stack.enter_context(self._staged(receipts)), self._receipts_name
                    )
                )
            self._execute(spark, *statements)

    def append(self, df: DataFrame, receipts: DataFrame) -> None:
        """Append rows and the load receipts that record them in a single transaction."""
        spark = df.sparkSession
        statements = []
        with ExitStack() as stack:
            for name, new_df in ((self.name, df), (self._receipts_name, receipts)):
                staged = stack.enter_context(self._staged(new_df))
                exists = self._exists(spark, name)
                statements.append(
                    _build_insert_sql(staged, name, new_df)
                    if exists
                    else self._rename(staged, name)
                )
            self._execute(spark, *statements)

    def replace_groups(self, group_keys: DataFrame, df: DataFrame) -> None:
        """Delete rows matching `group_keys` and insert `df`. Null key values compare as empty strings."""
        # Length prefixes make the composite key unambiguous; the final '.' keeps trailing spaces significant.
        key_exprs = (f"COALESCE(\"{name}\", '')" for name in group_keys.columns)
        concat_expr = " || ".join(
            f"TRIM(CAST(LENGTH({expr}) AS CHAR(10))) || ':' || {expr}"
            for expr in key_exprs
        )
        key = f"CAST({concat_expr} || '.' AS {'VARCHAR(32672)' if self._is_derby else 'TEXT'})"
        with self._staged(group_keys) as keys_table, self._staged(df) as staging_table:
            delete_sql = f"DELETE FROM {self.name} WHERE {key} IN (SELECT DISTINCT {key} FROM {keys_table})"
            self._execute(
                df.sparkSession,
                delete_sql,
                _build_insert_sql(staging_table, self.name, df),
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table in a single scan. PostgreSQL reads are partitioned by page range across connections."""
        properties = {**self.properties, "fetchsize": str(_FETCH_ROWS)}
        if self._is_derby:
            # Derby has no physical row IDs to partition on, and stores strings as CLOBs, which it cannot compare.
            return spark.read.jdbc(
                self.url,
                self.name,
                properties={**properties, "pushDownPredicate": "false"},
            )
        page_count_sql = f"SELECT pg_relation_size('{self.name}') / current_setting('block_size')::int"
        predicates = build_page_predicates(
            self._select_number(spark, page_count_sql), self.connections
        )
        return spark.read.jdbc(
            self.url, self.name, predicates=predicates, properties=properties
        )

    def receipts(self, spark: SparkSession) -> DataFrame | None:
        """Return the load receipts recorded so far, or None if there are none."""
        if not self._exists(spark, self._receipts_name):
            return None
        return spark.read.jdbc(
            self.url, self._receipts_name, properties=dict(self.properties)
        )

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _drop(self, spark: SparkSession, table_name: str) -> list[str]:
        return [f"DROP TABLE {table_name}"] if self._exists(spark, table_name) else []

    def _rename(self, old_name: str, new_name: str) -> str:
        unqualified_name = new_name.rpartition(".")[2]
        if self._is_derby:
            return f"RENAME TABLE {old_name} TO {unqualified_name}"
        return f"ALTER TABLE {old_name} RENAME TO {unqualified_name}"

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Write `df` to a staging table, yield its name and drop it on exit.

        Each task commits independently, so losing an executor just after a commit causes duplicate
        inserts. A row count check detects this and retries the staging write.
        """
        spark = df.sparkSession
        staging_table = f"{self.name}_stage_{uuid.uuid4().hex[:8]}"
        try:
            for _ in range(_STAGING_ATTEMPTS):
                expected_count = self._insert(df, staging_table)
                if (
                    self._select_number(spark, f"SELECT COUNT(*) FROM {staging_table}")
                    == expected_count
                ):
                    yield staging_table
                    return
            raise RuntimeError(
                f"could not stage exactly {expected_count} rows for {self.name}"
            )
        finally:
            self._execute(spark, *self._drop(spark, staging_table))

    def _insert(self, df: DataFrame, staging_table: str) -> int:
        """Write `df` to the staging table and return its row count, counting retried tasks only once."""
        observation = Observation()
        observed_df = df.repartition(self.connections).observe(
            observation, count("*").alias("rows")
        )
        writer = observed_df.write.option("batchsize", self.batch_size)
        writer.jdbc(
            self.url, staging_table, mode="overwrite", properties=dict(self.properties)
        )
        return observation.get["rows"]

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator:
        """Yield a JDBC statement in a transaction that commits on success and rolls back on error."""
        # Use Spark's connection factory, which also finds JDBC drivers loaded with `--packages`.
        sql = spark._jvm.org.apache.spark.sql
        properties = spark._jvm.PythonUtils.toScalaMap(dict(self.properties))
        options = sql.execution.datasources.jdbc.JDBCOptions(
            self.url, self.name, properties
        )
        connection = (
            sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(options)
            .apply(-1)
        )
        connection.setAutoCommit(False)
        try:
            yield connection.createStatement()
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def _execute(self, spark: SparkSession, *statements: str) -> None:
        with self._transaction(spark) as cursor:
            for statement in statements:
                cursor.executeUpdate(statement)

    def _select_number(self, spark: SparkSession, query: str) -> int:
        with self._transaction(spark) as cursor:
            result = cursor.executeQuery(query)
            result.next()
            return result.getLong(1)

    def _exists(self, spark: SparkSession, table_name: str) -> bool:
        try:
            self._select_number(spark, f"SELECT COUNT(*) FROM {table_name} WHERE 1 = 0")
        except Py4JJavaError as error:
            cause = error.java_exception
            is_sql_error = spark._jvm.Class.forName("java.sql.SQLException").isInstance(
                cause
            )
            if is_sql_error and cause.getSQLState() in _TABLE_NOT_FOUND_SQLSTATES:
                return False
            raise
        return True


def build_page_predicates(num_pages: int, num_partitions: int) -> list[str]:
    """Build `ctid` predicates that partition a PostgreSQL table by page range; the last is open-ended."""
    starts = [
        f"'({page},0)'::tid"
        for page in sorted(
            {num_pages * i // num_partitions for i in range(num_partitions)}
        )
    ]
    return [
        *(
            f"ctid >= {start} AND ctid < {end}"
            for start, end in zip(starts, starts[1:])
        ),
        f"ctid >= {starts[-1]}",
    ]


def _build_insert_sql(source: str, target: str, df: DataFrame) -> str:
    columns = ", ".join(f'"{name}"' for name in df.columns)
    return f"INSERT INTO {target} ({columns}) SELECT {columns} FROM {source}"


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet serving table on shared storage, for data volumes or clusters with no suitable database."""

    path: str

    def replace(self, df: DataFrame, receipts: DataFrame | None = None) -> None:
        """Overwrite the table with `df` and replace its load receipts, clearing them if none are given."""
        self._commit(df.sparkSession, all_rows=df, receipts=receipts)

    def append(self, df: DataFrame, receipts: DataFrame) -> None:
        """Append rows and the load receipts that record them in a single atomic rename."""
        self._commit(df.sparkSession, rows=df, receipts=receipts)

    def replace_groups(self, group_keys: DataFrame, df: DataFrame) -> None:
        """Delete rows matching `group_keys` and insert `df`. Null key values compare as empty strings."""
        self._commit(df.sparkSession, rows=df, dropped=group_keys)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current snapshot, applying appends and deletes in commit order."""
        base_load, *incremental_loads = self._loads(spark) or [
            {"rows": VersionedFolder(spark, self.path).current()}
        ]
        df, appended_paths = (
            spark.read.parquet(base_load.get("all_rows") or base_load["rows"]),
            [],
        )

        def union_appended() -> DataFrame:
            return df.union(spark.read.schema(df.schema).parquet(*appended_paths))

        for load in incremental_loads:
            if "dropped" in load:
                deleted_keys = spark.read.parquet(load["dropped"])
                key = array(
                    *(null_to_empty(col(name)) for name in deleted_keys.columns)
                )
                df = union_appended().join(
                    deleted_keys.select(key.alias("_key")),
                    key == col("_key"),
                    "left_anti",
                )
                appended_paths = []
            appended_paths.append(load["rows"])
        return union_appended()

    def receipts(self, spark: SparkSession) -> DataFrame | None:
        """Return the load receipts recorded so far, or None if there are none."""
        receipt_paths = [
            load["receipts"] for load in self._loads(spark) if "receipts" in load
        ]
        return spark.read.parquet(*receipt_paths) if receipt_paths else None

    def _commit(self, spark: SparkSession, **datasets: DataFrame | None) -> None:
        def write(path: str) -> None:
            for name, df in datasets.items():
                if df is not None:
                    df.write.parquet(f"{path}/{name}")

        versions = VersionedFolder(spark, self.path)
        versions.commit(max(versions.numbers(), default=-1) + 1, write)

    def _loads(self, spark: SparkSession) -> list[dict[str, str]]:
        """Return each load's dataset paths, starting from the most recent full overwrite."""
        versions = VersionedFolder(spark, self.path)
        loads = []
        for path in map(versions.path_of, reversed(versions.numbers())):
            loads.append(
                {
                    name: f"{path}/{name}"
                    for name in filesystem.list_children(spark, path)
                }
            )
            if "all_rows" in loads[-1]:
                break
        return loads[::-1]


ServingTable = JdbcTable | ParquetTable


def _create_embedded_database(spark: SparkSession, folder: str) -> str:
    """Create a temporary Derby database in a local folder and return its JDBC URL.

    Disk syncs are unnecessary here, and writers are faster with table locks than with row locks.
    Derby reads these settings from JVM system properties when a database boots, so they are set
    only during startup.
    """
    url = f"jdbc:derby:{folder}/derby"
    settings = {
        "derby.stream.error.file": f"{folder}/derby.log",
        "derby.system.durability": "test",
        "derby.storage.rowLocking": "false",
        "derby.locks.waitTimeout": "-1",
    }
    filesystem.make_folder(spark, f"file:{folder}")
    system = spark._jvm.System
    unset_keys = [key for key in settings if system.getProperty(key) is None]
    for key in unset_keys:
        system.setProperty(key, settings[key])
    try:
        spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true").close()
    finally:
        for key in unset_keys:
            system.clearProperty(key)
    return url


def create_scratch_table(spark: SparkSession) -> ServingTable:
    """Return an empty, uniquely named scratch table in the database set by `spark.tillstream.jdbcUrl`.

    If that is unset, local mode uses the embedded Derby that ships with Spark. Executors in other processes
    cannot connect to it, so clusters fall back to a Parquet table on shared storage, with a warning.
    """
    if url := spark.conf.get(JDBC_URL_SETTING, None):
        return JdbcTable(url, f"report_{uuid.uuid4().hex[:12]}")
    path = scratch_path(spark, "database")
    location = urlparse(filesystem.qualify_path(spark, path))
    if runs_in_one_process(spark) and location.scheme == "file":
        return JdbcTable(_create_embedded_database(spark, location.path), connections=4)
    warnings.warn(
        f"{JDBC_URL_SETTING} is not set; a Parquet table stands in for the database",
        stacklevel=2,
    )
    return ParquetTable(path)
