"""Tables of a continuous job, kept as the changes of its micro-batches.

A micro-batch appends the rows it changed. Readers take the newest row per key.
Now and then the last few folders of equal standing are merged into one, so a
row is rewritten once per power of ``FAN`` batches and not with every batch.
Rows are dealt to parts by a hash of their key, and a batch reads the parts of
its keys only. All tables of a job go on to the next batch in one step.

A first batch can be everything that ever landed. Its files are far smaller than
its rows in memory, so joins with them ask for a merge join: by the files' size
Spark would collect the rows in the driver and broadcast them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunefold.sources.versions import Versions

PARTS, FAN = 16, 8


def newest(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Keeps, per ``keys``, the rows that the last batch wrote."""
    return lambda rows: rows.withColumn("_last", F.max("batch").over(Window.partitionBy(*keys))).where("batch = _last").drop("_last")


@dataclass(frozen=True)
class Table:
    """Layout of one table: its columns, the column that deals rows to parts, and what is left of all rows ever written."""

    schema: str
    key: str
    current: Callable[[DataFrame], DataFrame]


class Changes:
    """The ``tables`` of one job below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, tables: dict[str, Table]):
        self._spark, self._versions, self._tables = spark, Versions(spark, folder), tables

    @staticmethod
    def _part(key: Column | str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(PARTS)).cast("int")

    def last_batch(self) -> int:
        """Number of the last batch whose changes are in force, -1 before the first."""
        return self._versions.read().get("batch", -1)

    def _rows(self, name: str, folders: list[str]) -> DataFrame:
        schema = f"{self._tables[name].schema}, part int"
        if not folders:
            return self._spark.createDataFrame([], schema)
        return self._spark.read.schema(schema).option("basePath", f"{self._versions.folder}/data/{name}").parquet(*folders).drop("run")

    def read(self, name: str, keys: DataFrame | None = None) -> DataFrame:
        """The current rows of a table; with ``keys``, a table of its key column, only those."""
        table = self._tables[name]
        rows = self._rows(name, [folder for _, folder in self._versions.read().get(name, [])])
        if keys is not None:
            parts = [row[0] for row in keys.select(self._part(table.key)).distinct().collect()]  # PARTS at most
            keys = keys.select(F.col(table.key).alias("_key")).distinct().hint("merge")
            rows = rows.where(F.col("part").isin(parts)).join(keys, F.col(table.key).eqNullSafe(F.col("_key")), "left_semi")
        return table.current(rows.drop("part"))

    def append(self, batch: int, changed: dict[str, DataFrame]) -> None:
        """Put the ``changed`` rows of a batch in force."""
        number = self._versions.number()
        state = self._versions.read(number)
        for name, rows in changed.items():
            folders = [*state.get(name, []), [0, self._write(name, rows)]]
            while len(folders) >= FAN and len({level for level, _ in folders[-FAN:]}) == 1:
                level, together = folders[-1][0], self._rows(name, [folder for _, folder in folders[-FAN:]]).drop("part")
                folders[-FAN:] = [[level + 1, self._write(name, self._tables[name].current(together))]]
            state[name] = folders
        self._versions.publish(state | {"batch": batch}, number)

    def _write(self, name: str, rows: DataFrame) -> str:
        folder = self._versions.new_folder(f"{name}/run=r")
        rows.withColumn("part", self._part(self._tables[name].key)).hint("rebalance", "part").write.partitionBy("part").parquet(folder)
        return folder
