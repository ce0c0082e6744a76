"""Parquet tables bucketed by key to avoid shuffling stored rows.

Spark reads bucketing metadata only from its catalog, so each read and write registers an
external table over the directories and drops it afterwards, leaving the data files intact.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dailylake.claims import get_or_create_int_setting
from dailylake.filesystem import Folder
from dailylake.schemas import INT, build_schema
from dailylake.scratch import materialize
from dailylake.session import scoped_settings, create_small_dataframe, get_task_slots
from dailylake.sources.partitioned import parse_partition_values

# Maximum lookup keys per bucket for a shuffle hash join; above this, use a sort-merge join.
_MAX_HASHED_KEYS = 2_000_000
_WRITE_SETTINGS = {
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


@dataclass(frozen=True)
class BucketedTable:
    """A bucketed table stored under ``path/dt=D/...``. ``schema`` includes dt and ``key``."""

    spark: SparkSession
    path: str
    schema: StructType
    key: str

    @cached_property
    def count(self) -> int:
        """The number of buckets: one per task slot of the session that first used the table."""
        return get_or_create_int_setting(
            self.spark, self.path, "_buckets", get_task_slots(self.spark)
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition by the bucket key so that each partition holds one bucket."""
        return df.repartition(self.count, self.key)

    def keys_of(self, df: DataFrame, max_rows: int) -> DataFrame:
        """Return the distinct keys of ``df``, partitioned by bucket and with a join hint.

        ``max_rows`` is an upper bound on the row count, used to choose the join strategy.
        """
        join_strategy = (
            "shuffle_hash" if max_rows <= _MAX_HASHED_KEYS * self.count else "merge"
        )
        return self.deal(df.select(self.key).distinct()).hint(join_strategy)

    def write(self, bucketed_df: DataFrame, *extra_partition_cols: str) -> None:
        """Overwrite the partitions (dt plus any extra columns) present in ``bucketed_df``.

        The input should already be repartitioned with :meth:`deal`.
        """
        partition_cols = ["dt", *extra_partition_cols]
        df = bucketed_df.select(
            *(name for name in self.schema.names if name != "dt"), *partition_cols
        )
        with (
            self._declared(df.schema, partition_cols) as table,
            scoped_settings(df.sparkSession, _WRITE_SETTINGS),
        ):
            df.write.insertInto(table, overwrite=True)

    @contextmanager
    def scan(self, partition_dirs: Sequence[str]) -> Iterator[DataFrame]:
        """Yield a scan of directories under ``path``, one bucket per task, valid in the block."""
        with self._declared(
            build_schema(self.schema, _folder=INT), ["dt", "_folder"]
        ) as table:
            partition_specs = [
                f"PARTITION (dt = {_quote_sql_string(parse_partition_values(name)[0])}, _folder = {index}) "
                f"LOCATION {_quote_sql_string(f'{self._location}/{name}')}"
                for index, name in enumerate(partition_dirs)
            ]
            if partition_specs:
                self.spark.sql(f"ALTER TABLE {table} ADD {' '.join(partition_specs)}")
            yield self.spark.table(table).select(*self.schema.names)

    def look_up(
        self, partition_dirs: Sequence[str], df: DataFrame, max_rows: int
    ) -> DataFrame:
        """Return stored rows whose key appears in ``df``. Only the lookup keys are shuffled."""
        if not partition_dirs:
            return create_small_dataframe(self.spark, [], self.schema)
        with self.scan(partition_dirs) as stored_df:
            return materialize(
                stored_df.join(self.keys_of(df, max_rows), self.key, "left_semi")
            )

    @cached_property
    def _location(self) -> str:
        return Folder(self.spark, self.path).qualified()

    @contextmanager
    def _declared(
        self, schema: StructType, partition_cols: Sequence[str]
    ) -> Iterator[str]:
        table = f"spark_catalog.default.dailylake_{uuid.uuid4().hex}"
        columns_ddl = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in schema
        )
        self.spark.sql(
            f"CREATE TABLE {table} ({columns_ddl}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic') "
            f"PARTITIONED BY ({', '.join(partition_cols)}) "
            f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.count} BUCKETS "
            f"LOCATION {_quote_sql_string(self._location)}"
        )
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE {table}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
