"""Read and write relational database tables over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from itertools import compress, pairwise, product
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import count, isnull

from genelean.workspace import checkpoint_measuring, new_scratch_path

SETTINGS_PREFIX = "spark.genelean.jdbc."

_MAX_LOAD_ATTEMPTS = 3
_PARTITION_BOUNDS_SAMPLE_SIZE = 20_000
_DERBY_MAX_VARCHAR = "VARCHAR(32672)"
# Tasks wait on a single table lock instead of each holding a lock for every row written.
_DERBY_BULK_LOAD_PROPERTIES = {
    "derby.storage.rowLocking": "false",
    "derby.locks.waitTimeout": "3600",
}


class TableExistsError(RuntimeError):
    """Raised when the table to be created already exists."""


class DatabaseConnectionError(ConnectionError):
    """Raised when a database connection cannot be opened."""


@dataclass(frozen=True)
class Database:
    """A database configured by Spark JDBC options: ``url``, optional ``user`` and ``password``."""

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    connections: int = 8

    def __post_init__(self):
        required_options = ["url", *(["password"] if self.options.get("user") else [])]
        for name in required_options:
            if not self.options.get(name):
                raise ValueError(
                    f"The database setting {SETTINGS_PREFIX}{name} is missing"
                )

    @classmethod
    def from_settings(
        cls, spark: SparkSession, embedded_if_unset: bool = False
    ) -> Database:
        """Build a ``Database`` from the session's ``spark.genelean.jdbc.*`` settings.

        With ``embedded_if_unset``, a local-mode session without these settings falls back to a new
        embedded Derby database. Other processes cannot open it, so a cluster always needs them.
        """
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        is_local_mode = spark.sparkContext.master.split("[")[0] == "local"
        if embedded_if_unset and is_local_mode and not options:
            return cls._new_embedded(spark)
        return cls(spark, options)

    @classmethod
    def _new_embedded(cls, spark: SparkSession) -> Database:
        scratch_uri = urlparse(new_scratch_path(spark, "database"))
        if scratch_uri.scheme not in ("", "file"):
            raise ValueError(
                f"Derby cannot write to {scratch_uri.scheme}; set {SETTINGS_PREFIX}url"
            )
        url = f"jdbc:derby:{scratch_uri.path}"
        database = cls(spark, {"url": f"{url};create=true"})
        for name, value in _DERBY_BULK_LOAD_PROPERTIES.items():
            database._execute(
                f"CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY('{name}', '{value}')"
            )
        # The properties take effect after a restart. Derby raises even on a clean shutdown.
        with suppress(Py4JJavaError):
            spark._jvm.java.sql.DriverManager.getConnection(f"{url};shutdown=true")
        return cls(spark, {"url": url})

    def exists(self, table: str) -> bool:
        """Return whether the table exists."""
        with self._connection(table) as (jdbc_utils, connection, options):
            return jdbc_utils.tableExists(connection, options)

    def require_absent(self, table: str) -> None:
        """Raise ``TableExistsError`` if the table exists."""
        if self.exists(table):
            raise TableExistsError(f"The table {table} exists already")

    def create(
        self, table: str, df: DataFrame, filter_columns: Sequence[str] = ()
    ) -> int:
        """Create and load a table, and return its row count. Raise if the table exists.

        Each task commits independently, so a failed load leaves partial data, and a task lost just
        after its commit is retried and inserts duplicates. Rows are therefore written to a staging
        table, which is renamed only after its row count is verified. ``filter_columns`` lists the
        string columns that queries will filter on.

        ``df`` is first checkpointed and counted at full cluster parallelism, so the
        ``connections`` limit throttles only the inserts.
        """
        self.require_absent(table)
        non_null_counts = {f"filled_{name}": count(name) for name in filter_columns}
        checkpointed_df, metrics = checkpoint_measuring(
            df, rows=count("*"), **non_null_counts
        )
        expected_count = metrics["rows"]
        columns_with_nulls = [
            name
            for name in filter_columns
            if metrics[f"filled_{name}"] < expected_count
        ]
        # Spark binds null strings as CLOB on Derby, which the VARCHAR filter columns reject.
        subsets = list(
            _split_by_null_columns(
                checkpointed_df, columns_with_nulls if self._is_derby else ()
            )
        )
        for _ in range(_MAX_LOAD_ATTEMPTS):
            staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
            try:
                for subset_df in subsets:
                    self._insert(staging_table, subset_df, filter_columns)
                if self._count(staging_table) == expected_count:
                    self._rename(staging_table, table)
                    return expected_count
            finally:
                if self.exists(staging_table):
                    self._execute(f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"No load of {table} ended with exactly {expected_count} rows"
        )

    def read(self, table: str, partition_column: str | None = None) -> DataFrame:
        """Read a table, with filters pushed down to the database.

        If a numeric ``partition_column`` is given, its ranges are read in parallel. The first rows
        are sampled only to choose the partition bounds; the ranges still cover every value.
        """
        table_df = self._reader().option("dbtable", table).load()
        if partition_column is None or self.connections == 1:
            return table_df
        probabilities = [i / self.connections for i in range(1, self.connections)]
        sample_df = table_df.select(partition_column).limit(
            _PARTITION_BOUNDS_SAMPLE_SIZE
        )
        bounds = [
            f"{bound:e}"
            for bound in sample_df.approxQuantile(partition_column, probabilities, 0.01)
        ]
        if not bounds:
            return table_df
        column = self._dialect().quoteIdentifier(partition_column)
        predicates = [
            f"{column} IS NULL OR {column} < {bounds[0]}",
            *(
                f"{column} >= {low} AND {column} < {high}"
                for low, high in pairwise(bounds)
            ),
            f"{column} >= {bounds[-1]}",
        ]
        return self._reader().jdbc(self.options["url"], table, predicates=predicates)

    def read_lowest(
        self,
        table: str,
        key: str,
        value: str | None,
        order_by: str,
        k: int,
        with_ties: bool = True,
    ) -> DataFrame:
        """Read the ``k`` rows with the lowest numeric ``order_by`` where ``key`` equals ``value``.

        The filter, sort and limit run in the database; ``None`` matches nothing. ``with_ties`` also
        returns rows tied with the last one, as the database may collate differently from Spark.
        """
        dialect = self._dialect()
        column = dialect.quoteIdentifier(order_by)
        key = dialect.quoteIdentifier(key)
        if value is None:
            key_predicate = "1 = 0"
        else:
            # Some databases ignore trailing spaces in string comparisons.
            literal = dialect.compileValue(value)
            key_predicate = f"{key} = {literal} AND LENGTH({key}) = LENGTH({literal})"
        from_where = f"FROM {table} WHERE {key_predicate} AND {column} IS NOT NULL"
        limit = (
            f"FETCH FIRST {int(k)} ROWS ONLY"
            if self._is_derby
            else dialect.getLimitClause(k)
        )
        query_body = f"{from_where} ORDER BY {column} {limit}"
        if with_ties:
            cutoff_query = (
                f"SELECT MAX({column}) FROM (SELECT {column} {query_body}) lowest"
            )
            query_body = f"{from_where} AND {column} <= ({cutoff_query})"
        return self._reader().option("query", f"SELECT * {query_body}").load()

    @property
    def _is_derby(self) -> bool:
        return self.options["url"].startswith("jdbc:derby:")

    def _reader(self) -> DataFrameReader:
        return (
            self.spark.read.format("jdbc")
            .option("fetchsize", 10_000)
            .options(**self.options)
        )

    def _insert(self, table: str, df: DataFrame, filter_columns: Sequence[str]) -> None:
        options = {"batchsize": 10_000, "numPartitions": self.connections}
        if self._is_derby and filter_columns:
            # Spark maps strings to CLOB on Derby, and CLOBs cannot be compared.
            column_types = ", ".join(
                f"{name} {_DERBY_MAX_VARCHAR}" for name in filter_columns
            )
            options["createTableColumnTypes"] = column_types
        options |= {**self.options, "dbtable": table}
        df.write.format("jdbc").options(**options).save(mode="append")

    def _count(self, table: str) -> int:
        count_df = (
            self._reader().option("query", f"SELECT COUNT(*) AS n FROM {table}").load()
        )
        return int(count_df.first()[0])

    def _rename(self, table: str, new_name: str) -> None:
        unqualified_name = new_name.rpartition(".")[2]
        prefix = (
            f"RENAME TABLE {table}" if self._is_derby else f"ALTER TABLE {table} RENAME"
        )
        self._execute(f"{prefix} TO {unqualified_name}")

    def _execute(self, statement: str) -> None:
        with self._connection() as (_, connection, _):
            connection.createStatement().executeUpdate(statement)

    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.options["url"]
        )

    @contextmanager
    def _connection(self, table: str = "unused") -> Iterator[tuple]:
        """Open a connection with the same connection factory as Spark's JDBC source."""
        jvm = self.spark._jvm
        jdbc_package = jvm.org.apache.spark.sql.execution.datasources.jdbc
        try:
            options = jdbc_package.JdbcOptionsInWrite(
                jvm.PythonUtils.toScalaMap({**self.options, "dbtable": table})
            )
            connection = self._dialect().createConnectionFactory(options).apply(-1)
        except (Py4JJavaError, PySparkException) as error:
            # The URL may contain a password, so the message includes only the config key.
            raise DatabaseConnectionError(
                f"The database cannot be reached; check {SETTINGS_PREFIX}url, the credentials,"
                " and that its JDBC jar is on the class path"
            ) from error
        try:
            yield jdbc_package.JdbcUtils, connection, options
        finally:
            connection.close()


def _split_by_null_columns(
    df: DataFrame, columns: Sequence[str]
) -> Iterator[DataFrame]:
    """Split rows by which ``columns`` are null and drop those columns. Non-null rows come first."""
    for null_mask in product((False, True), repeat=len(columns)):
        subset_df = df
        for name, is_null in zip(columns, null_mask):
            subset_df = subset_df.where(isnull(name) == is_null)
        yield subset_df.drop(*compress(columns, null_mask))
