"""Partitioned JDBC reads from a relational database."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

_DEFAULT_OPTIONS = {
    # Purchases are evenly distributed over time; partitioning by customer ID would be skewed.
    "partitionColumn": "invoice_date",
    "numPartitions": "8",
    # Without a fetch size, some JDBC drivers fetch an entire partition at once.
    "fetchsize": "10000",
    "preferTimestampNTZ": "true",
}

_Bound = int | date | None


@dataclass(frozen=True)
class JdbcTable:
    """A database table read through a caller-configured JDBC connection.

    ``options`` are Spark JDBC source options: ``url``, ``user``, ``password`` and so on. The read
    is split into ``numPartitions`` ranges of ``partitionColumn``, which must be an integer, date or
    timestamp column and should be indexed. Its bounds are queried from the database, and rows
    where it is null go to the first partition.
    """

    table: str
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession, prefix: str, table: str) -> JdbcTable:
        """Create an instance using the session config keys under ``prefix`` as options."""
        conf_keys = [key for key in spark.conf.getAll if key.startswith(prefix)]
        options = {key.removeprefix(prefix): spark.conf.get(key) for key in conf_keys}
        if "url" not in options:
            raise ValueError(f"set {prefix}url to the address of the database")
        return cls(table, options)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table. Downstream projections and filters are pushed down to the database."""
        options = {**_DEFAULT_OPTIONS, **self.options}
        url = options.pop("url")
        column = options.pop("partitionColumn")
        bounds_query = f"(SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {self.table}) b"
        lower, upper = spark.read.jdbc(url, bounds_query, properties=options).first()
        predicates = _build_partition_predicates(
            column, lower, upper, int(options["numPartitions"])
        )
        return spark.read.jdbc(
            url, self.table, predicates=predicates, properties=options
        )


def _build_partition_predicates(
    column: str, lower: _Bound, upper: _Bound, n_partitions: int
) -> list[str]:
    """Build range predicates such that every row matches exactly one.

    Spark's built-in JDBC partitioning does not support timestamps without a time zone.
    """
    if lower == upper or n_partitions == 1:
        return ["1 = 1"]
    boundaries = sorted(
        {lower + (upper - lower) * i // n_partitions for i in range(1, n_partitions)}
    )
    literals = [
        f"'{bound}'" if isinstance(bound, date) else str(bound) for bound in boundaries
    ]
    return [
        f"{column} < {literals[0]} OR {column} IS NULL",
        *(
            f"{column} >= {start} AND {column} < {end}"
            for start, end in pairwise(literals)
        ),
        f"{column} >= {literals[-1]}",
    ]
