"""The stored account table: changed in place, part by part.

Accounts lie in parts by a hash of their id. Requests are applied to the parts
that hold their ids, and only parts whose rows change are written anew; all
others keep their files. The new parts, the ids of the requests that were
applied and the answers to lookups come into force together (see ``Versions``),
so a request takes effect exactly once, also when a job is repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefold.functions.text import trim_control
from tunefold.operators.accounts import ACCOUNT_COLUMNS, lookups_as_of_time
from tunefold.sources.versions import Versions

PARTS = 64
_ACCOUNT, _LOOKUP = "id string, password string, is_admin boolean", "request_id long, user_id string, is_free boolean, password string, is_admin boolean"


class AccountTable:
    """The account table below ``folder``; ``roster`` is what it starts with if there is none yet."""

    def __init__(self, spark: SparkSession, folder: str, roster: DataFrame, parts: int = PARTS):
        self._spark, self._versions = spark, Versions(spark, folder)
        if not self._versions.number():
            state = {"parts": {}, "n_parts": parts, "applied": [], "lookups": []}
            everywhere = roster.select(*ACCOUNT_COLUMNS, self._part(F.col("id"), parts))
            self._versions.publish(state | {"parts": self._write(everywhere, range(parts))}, 0)

    @staticmethod
    def _part(user_id: Column, parts: int) -> Column:
        return F.pmod(F.xxhash64(user_id), F.lit(parts)).cast("int").alias("part")

    def _write(self, rows: DataFrame, parts) -> dict[str, str]:
        """Write ``rows`` with their ``part``; return the folders of the given parts that have any."""
        folder = self._versions.new_folder("accounts")
        rows.hint("rebalance", "part").write.partitionBy("part").parquet(folder)
        held = {row["part"] for row in self._spark.read.parquet(folder).select("part").distinct().collect()} if parts else set()
        return {str(part): f"{folder}/part={part}" for part in parts if part in held}

    def _read(self, folders: list[str], schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(*folders) if folders else self._spark.createDataFrame([], schema)

    def files(self) -> dict[str, str]:
        """The folder of every part that holds accounts."""
        return self._versions.read()["parts"]

    def accounts(self) -> DataFrame:
        return self._read(list(self.files().values()), _ACCOUNT)

    def lookups(self) -> DataFrame:
        """All lookups so far, answered as of their time among the requests they came with."""
        return self._read(self._versions.read()["lookups"], _LOOKUP)

    def apply(self, requests: DataFrame, change: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
        """Apply the ``requests`` not applied before and return the whole table.

        ``change`` takes requests and accounts and returns the new accounts, each
        depending on the requests for its own id only.
        """
        number = self._versions.number()
        state = self._versions.read(number)
        new = requests.join(self._read(state["applied"], "request_id long"), "request_id", "left_anti").select(*requests.columns)
        new = new.withColumn("part", self._part(trim_control(F.col("user_id")), state["n_parts"]))
        touched = [row["part"] for row in new.select("part").distinct().collect()]  # at most as many as there are parts
        if not touched:
            return self.accounts()
        held = self._read([state["parts"][str(part)] for part in touched if str(part) in state["parts"]], _ACCOUNT)
        new = new.drop("part")

        fresh = self._versions.new_folder("changed")
        change(new, held).select(*ACCOUNT_COLUMNS, self._part(F.col("id"), state["n_parts"])).write.parquet(fresh)
        table = self._spark.read.parquet(fresh)
        before = held.select("id", F.struct("password", "is_admin").alias("old"))
        differs = ~F.struct("password", "is_admin").eqNullSafe(F.col("old"))
        changed = [row["part"] for row in table.join(before, "id", "left").where(differs).select("part").distinct().collect()]
        parts = self._write(table.where(F.col("part").isin(changed)), changed)

        applied, answers = self._versions.new_folder("applied"), self._versions.new_folder("lookups")
        new.select("request_id").write.parquet(applied)
        lookups_as_of_time(new, held).write.parquet(answers)
        self._versions.publish(state | {
            "parts": state["parts"] | parts, "applied": [*state["applied"], applied], "lookups": [*state["lookups"], answers]}, number)
        return self.accounts()
