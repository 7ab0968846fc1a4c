"""Selection, de-duplication, merging, pending work and numbering.

De-duplication is always a grouped ``min_by``/``max_by`` over an ordering
struct: Spark combines it map-side, so an id with millions of copies (a hit
track on a tenth of all playlists) is reduced before the shuffle instead of
being sorted in one task, as a ``row_number`` window would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunefold.functions import json as J
from tunefold.functions.text import clean_text
from tunefold.operators import extract as X
from tunefold.operators import responses as RS
from tunefold.session import materialize

DEFAULT_PER_USER, DEFAULT_MIN_SIZE, DEFAULT_MAX_SIZE = 12, 5, 50
TRACK_COLUMNS = ("id", "name", "album_id", "added", "duration_ms", "track_number", "explicit", "popularity")


def first_per_key(df: DataFrame, key: str | list[str], order: list[Column], cols: list[str]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` supplies ``cols``."""
    keys = [key] if isinstance(key, str) else key
    pick = F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order)).alias("_r")
    return df.groupBy(*keys).agg(pick).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols if c not in keys])


def dense_index(df: DataFrame, order_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``idx`` = 0, 1, 2, ... in ascending ``order_col`` order, without a single-task sort.

    Rows are range-partitioned on the column, numbered inside each range, and
    each range is shifted by the row count of the ranges before it.  Only one
    row per range is ever gathered (to compute the offsets).  The partitioned
    rows are written once: range bounds come from a sample, and a second
    evaluation could draw other bounds for the counts than for the numbers.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n, order_col).withColumn("_part", F.spark_partition_id()))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", F.coalesce(
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(order_col)) - 1)
    return (local.join(F.broadcast(offsets), "_part")  # one row per range partition
            .withColumn("idx", (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_part", "_offset", "_local"))


# ---------------------------------------------------------------- playlist selection

def select_playlists(owned: DataFrame, playlists: DataFrame, n: int = DEFAULT_PER_USER,
                     min_size: int = DEFAULT_MIN_SIZE, max_size: int = DEFAULT_MAX_SIZE,
                     users: DataFrame | None = None) -> DataFrame:
    """Per user, the first n owned playlists in listing order whose declared size is in bounds.

    ``owned`` is ``owned_playlist_ids`` output; ``playlists`` the extracted
    playlist records.  A candidate without a record neither qualifies nor takes
    a slot; a playlist listed twice for one user keeps its first position.
    The per-user limit is planned as a window group limit, so a user with a
    huge listing contributes only n rows per map task to the shuffle.
    """
    if users is not None:
        owned = owned.join(users.select(F.col("user_id")).distinct(), "user_id", "left_semi")
    sized = (playlists.filter(F.col("total_tracks").between(min_size, max_size))
             .select(F.col("id").alias("playlist_id")))
    firsts = (owned.join(sized, "playlist_id", "left_semi")
              .groupBy("user_id", "playlist_id").agg(F.min(F.struct("page_no", "pos")).alias("at")))
    w = Window.partitionBy("user_id").orderBy("at")
    return (firsts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("user_id", "playlist_id", F.col("rank").cast("int")))


def drop_empty_playlists(selected: DataFrame, playlists: DataFrame, playlist_tracks: DataFrame) -> DataFrame:
    """Selected playlists that yielded at least one valid track; slots are not refilled."""
    ids = selected.select(F.col("playlist_id").alias("id")).distinct()
    with_tracks = playlist_tracks.select(F.col("playlist_id").alias("id"))
    return (playlists.join(ids, "id", "left_semi").join(with_tracks, "id", "left_semi")
            .select(*X.PLAYLIST_COLUMNS))


# ---------------------------------------------------------------- entity merging

def dedup_entities(held: DataFrame, new: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """Merge new records into held rows: held ids keep their rows; a new id takes its first record.

    ``new`` carries ``page_no`` and ``pos``; the lowest (page_no, pos) wins.
    Merging the same batch twice, or an empty batch, changes nothing.
    """
    held_rows = held.select(*cols)
    fresh = new.join(held.select("id").distinct(), "id", "left_anti")
    firsts = first_per_key(fresh, "id", [F.col("page_no"), F.col("pos")], list(cols))
    return held_rows.unionByName(firsts.select(*cols))


def merge_tracks(playlist_tracks: DataFrame, album_tracks: DataFrame) -> DataFrame:
    """One record per track id; a playlist copy beats an album copy.

    Playlist copies: earliest added (NULL last), then playlist id, page, position.
    Album copies: album id, page, position.
    """
    cols = [*TRACK_COLUMNS, "artist_ids"]
    p = playlist_tracks.select(*cols, F.lit(0).alias("_src"), F.col("playlist_id").alias("_parent"),
                               "page_no", "pos")
    a = album_tracks.select(*cols, F.lit(1).alias("_src"), F.col("album_id").alias("_parent"), "page_no", "pos")
    order = [F.col("_src"), F.col("added").isNull(), F.col("added"), F.col("_parent"), F.col("page_no"),
             F.col("pos")]
    return first_per_key(p.unionByName(a), "id", order, cols)


def upsert_tracks(stored: DataFrame, merged: DataFrame) -> DataFrame:
    """Stored rows win; new ids take the merged record, unknown popularity written as -1."""
    fresh = (merged.join(stored.select("id").distinct(), "id", "left_anti")
             .withColumn("popularity", F.coalesce(F.col("popularity"), F.lit(-1))))
    return stored.select(*TRACK_COLUMNS).unionByName(fresh.select(*TRACK_COLUMNS))


# ---------------------------------------------------------------- pending work

def pending_ids(tracks: DataFrame, albums: DataFrame, track_artists: DataFrame,
                album_artists: DataFrame, artists: DataFrame) -> DataFrame:
    """Referenced album and artist ids with no entity row (exact, case-sensitive)."""
    album_refs = tracks.select(F.col("album_id").alias("id")).filter(F.col("id") != "").distinct()
    albums_missing = album_refs.join(albums.select("id"), "id", "left_anti")
    artist_refs = (track_artists.select(F.col("artist_id").alias("id"))
                   .unionByName(album_artists.select(F.col("artist_id").alias("id"))).distinct())
    artists_missing = artist_refs.join(artists.select("id"), "id", "left_anti")
    return (albums_missing.select(F.lit("album").alias("entity"), "id")
            .unionByName(artists_missing.select(F.lit("artist").alias("entity"), "id")))


def batch_ids(pending: DataFrame, size: int = 20) -> DataFrame:
    """Cut each entity's pending ids, in ascending order, into comma-joined batches of ``size``."""
    out = None
    for entity in ("album", "artist"):
        indexed = dense_index(pending.filter(F.col("entity") == entity).select("entity", "id"), "id")
        part = (indexed.withColumn("batch_no", F.floor(F.col("idx") / size).cast("long"))
                .groupBy("entity", "batch_no")
                .agg(F.array_join(F.array_sort(F.collect_list("id")), ",").alias("ids"),  # at most `size` ids
                     F.count(F.lit(1)).cast("int").alias("n_ids")))
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- genres

class EmptySeedList(ValueError):
    """The genre seed list is empty or missing."""


def seed_genres(items: DataFrame) -> DataFrame:
    """Cleaned string elements of the genre seed responses: (name)."""
    seeds = RS.batch_items(items).filter(F.col("kind") == "genre_seeds")
    return seeds.filter(J.is_string(F.col("item"))).select(
        clean_text(F.try_variant_get(F.col("item"), "$", "string")).alias("name"))


def number_genres(names: DataFrame) -> DataFrame:
    """Distinct non-empty names numbered 1..n in ascending code-point order: (id, name)."""
    distinct = names.filter(F.col("name") != "").distinct()
    return dense_index(distinct, "name").select((F.col("idx") + 1).alias("id"), "name")


def genre_dictionary(items: DataFrame, artists: DataFrame | None = None) -> DataFrame:
    """Seed genres united with every extracted artist's genres, numbered by name.

    Raises ``EmptySeedList`` when the seed list is empty or missing.
    """
    seeds = seed_genres(items)
    if seeds.isEmpty():
        raise EmptySeedList("the genre seed list is empty or missing")
    art = artists if artists is not None else X.extract_artists(items)
    names = seeds.unionByName(art.select(F.explode("genres").alias("name")))
    return number_genres(names)
