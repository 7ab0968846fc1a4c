"""Sort listeners into groups of similar taste in genres: k-means on the directions of their profiles.

Centres are small, as they have one value per genre of the dictionary. Every
step reads the profiles once, and only sums per group leave a task.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunefold.session import written

GROUPS = 8
# The first centres are chosen among so many different tastes.
SEED_TASTES = 2000
# Grouping ends when at most this share of listeners is nearer to another group, by more than the cosine below.
UNSETTLED, NEARER = 0.005, 1e-6


@dataclass(frozen=True)
class _Grouping:
    """Every listener belongs to the nearest centre, except those that keep a group from being empty."""

    centres: np.ndarray
    kept: dict[str, int] = field(default_factory=dict)

    def of(self, owners: np.ndarray, profiles: _Profiles) -> np.ndarray:
        groups = profiles.cosines(self.centres).argmax(1)
        for owner, group in self.kept.items():
            groups[owners == owner] = group
        return groups


class _Profiles:
    """The profiles of a batch, scaled to length 1, as one run of genre numbers and values."""

    def __init__(self, genres: pa.Array, shares: pa.Array):
        self.sizes = pc.list_value_length(genres).to_numpy(zero_copy_only=False)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.genres, values = genres.flatten().to_numpy(), shares.flatten().to_numpy()
        self.values = values / np.repeat(np.sqrt(np.add.reduceat(values * values, self.starts)), self.sizes)

    def cosines(self, centres: np.ndarray) -> np.ndarray:
        return np.stack([np.add.reduceat(self.values * centre[self.genres], self.starts) for centre in centres], 1)


def _directions(sums: np.ndarray) -> np.ndarray:
    return sums / np.linalg.norm(sums, axis=1, keepdims=True)


def _read(batches):
    for batch in batches:
        if batch.num_rows:
            yield np.array(batch.column("owner_id").to_pylist(), object), _Profiles(batch.column("genres"), batch.column("shares"))


def _step(listeners: DataFrame, now: _Grouping | None, then: _Grouping) -> tuple[float, np.ndarray, np.ndarray]:
    """How many listeners are nearer to another of ``then``'s centres than to that of their group ``now``, and sizes and sums of the groups ``then``."""
    k, width = then.centres.shape

    def add(batches):
        sums, sizes, unsettled = np.zeros(k * width), np.zeros(k), 0
        for owners, profiles in _read(batches):
            groups = then.of(owners, profiles)
            sums += np.bincount(np.repeat(groups, profiles.sizes) * width + profiles.genres, profiles.values, k * width)
            sizes += np.bincount(groups, minlength=k)
            if now:
                cosines = profiles.cosines(then.centres)
                unsettled += int((cosines.max(1) - cosines[np.arange(len(owners)), now.of(owners, profiles)] > NEARER).sum())
        values = np.concatenate([sums, sizes, [unsettled]])
        cells = np.flatnonzero(values)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(values[cells])], ["cell", "value"])

    total = np.zeros(k * width + k + 1)
    for cell, value in listeners.mapInArrow(add, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect():  # one row per group and genre
        total[cell] = value
    return total[-1], total[k * width : -1], total[: k * width].reshape(k, width)


def _grouped(listeners: DataFrame, grouping: _Grouping, centres: np.ndarray) -> DataFrame:
    """``owner_id``, its group and the cosine with that group's centre."""

    def assign(batches):
        for owners, profiles in _read(batches):
            groups = grouping.of(owners, profiles)
            near = profiles.cosines(centres)[np.arange(len(owners)), groups]
            yield pa.RecordBatch.from_arrays([pa.array(owners, pa.string()), pa.array(groups, pa.int32()), pa.array(near)], ["owner_id", "group", "similarity"])

    return listeners.mapInArrow(assign, "owner_id string, group int, similarity double")


def _without_empty_groups(listeners: DataFrame, grouping: _Grouping) -> tuple[_Grouping, np.ndarray]:
    """``grouping`` and the sums of its groups, after the listener farthest from the others went to each empty group."""
    while True:
        _, sizes, sums = _step(listeners, None, grouping)
        if sizes.all():
            return grouping, sums
        farthest = _grouped(listeners, grouping, grouping.centres).where(F.col("group").isin(np.flatnonzero(sizes > 1).tolist()))
        owner = farthest.where(~F.col("owner_id").isin([*grouping.kept])).orderBy("similarity", "owner_id").first()["owner_id"]
        grouping = replace(grouping, kept=grouping.kept | {owner: int(np.flatnonzero(sizes == 0)[0])})


def _seeds(tastes: np.ndarray, k: int) -> np.ndarray:
    """``k`` of the tastes, each drawn with odds that grow with its distance from those drawn before."""
    rng = np.random.default_rng(0)
    chosen = [0]
    while len(chosen) < k:
        apart = np.maximum(1 - (tastes @ tastes[chosen].T).max(1), 1e-12)
        apart[chosen] = 0
        chosen.append(int(rng.choice(len(tastes), p=apart / apart.sum())))
    return tastes[chosen]


def taste_groups(profiles: DataFrame, k: int = GROUPS) -> DataFrame:
    """``owner_id``, ``group_no``, ``top_genre`` and ``similarity`` for every listener in ``profiles``.

    ``profiles`` has ``owner_id``, ``genre_name`` and ``occurrences``, one row
    per listener and genre. There are ``k`` groups, numbered from the largest
    on, or one per taste if there are fewer tastes than ``k``; listeners have
    the same taste if their occurrences are in the same proportions. A group is
    named by the genre that leads the mean of its members' profiles, and
    ``similarity`` is the cosine with that mean. Null owners have no row.
    """
    spark = profiles.sparkSession
    known = written(profiles.where("owner_id is not null and occurrences > 0"), "profiles")
    names = sorted((r[0] for r in known.select("genre_name").distinct().collect()), key=lambda name: (name is None, name))  # part of the genre dictionary
    numbers = spark.createDataFrame(list(enumerate(names)), "genre int, name string")
    row = F.array_sort(F.collect_list(F.struct("genre", "occurrences")))
    per_owner = known.join(F.broadcast(numbers), F.col("genre_name").eqNullSafe(F.col("name"))).groupBy("owner_id").agg(row.alias("row"), F.sum("occurrences").alias("total"))
    listeners = written(per_owner.select("owner_id", F.col("row.genre").alias("genres"), F.transform("row.occurrences", lambda n: n / F.col("total")).alias("shares")), "listeners")

    different = listeners.select("genres", "shares").distinct().orderBy(F.xxhash64("genres", "shares"), "genres", "shares").limit(max(SEED_TASTES, k)).collect()
    tastes = np.zeros((len(different), len(names)))
    for taste, (genres, shares) in zip(tastes, different):
        taste[genres] = shares
    if len(different) <= k:
        numbered = spark.createDataFrame([(i, *taste) for i, taste in enumerate(different)], "group int, genres array<int>, shares array<double>")
        found, centres = listeners.join(F.broadcast(numbered), ["genres", "shares"]).select("owner_id", "group", F.lit(1.0).alias("similarity")), tastes
    else:
        now, centres = None, _seeds(_directions(tastes), k)
        listed = listeners.count()
        while True:
            then = _Grouping(centres)
            unsettled, sizes, sums = _step(listeners, now, then)
            if now and unsettled <= UNSETTLED * listed:
                break
            if not sizes.all():
                then, sums = _without_empty_groups(listeners, then)
            now, centres = then, _directions(sums)
        found = _grouped(listeners, now, centres)

    found = written(found, "taste-groups")
    sizes = found.groupBy("group").count().orderBy(F.desc("count"), "group").collect()  # one row per group
    leading = [int(np.flatnonzero(centre >= centre.max() * (1 - 1e-12))[0]) for centre in centres]
    labels = spark.createDataFrame([(r["group"], no, names[leading[r["group"]]]) for no, r in enumerate(sizes, 1)], "group int, group_no int, top_genre string")
    return found.join(F.broadcast(labels), "group").select("owner_id", "group_no", "top_genre", "similarity")
