"""Schemas of the stored catalogue tables and a loader for them.

Tables are Parquet files ``<root>/<name>.parquet``.  They are always read with
an explicit schema (no inference, no footer merging), so an all-digit id stays
text and a timestamp stays a timestamp.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, B, TS = T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType(), T.TimestampType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "api_responses": _schema(
        ("kind", S), ("parent_id", S), ("page_no", I), ("status", I), ("body", S),
        ("fetched_at", TS), ("landed_at", TS),
    ),
    "genres": _schema(("id", L), ("name", S)),
    "owners": _schema(("id", S), ("name", S)),
    "playlists": _schema(
        ("id", S), ("name", S), ("description", S), ("owner_id", S), ("public", B),
        ("followers", I), ("total_tracks", I),
    ),
    "tracks": _schema(
        ("id", S), ("name", S), ("album_id", S), ("added", TS), ("duration_ms", I),
        ("track_number", I), ("explicit", B), ("popularity", I),
    ),
    "albums": _schema(("id", S), ("name", S), ("tracks", I), ("popularity", I)),
    "artists": _schema(("id", S), ("name", S), ("popularity", I), ("followers", I)),
    "track_artists": _schema(("id", S), ("artist_id", S)),
    "album_artists": _schema(("id", S), ("artist_id", S)),
    "artist_genres": _schema(("id", S), ("genre_id", L)),
    "playlist_tracks": _schema(("id", S), ("track_id", S)),
    "account_requests": _schema(
        ("request_id", L), ("user_id", S), ("action", S), ("password", S), ("requested_at", TS),
    ),
}

CATALOGUE_TABLES = (
    "genres", "owners", "playlists", "tracks", "albums", "artists",
    "track_artists", "album_artists", "artist_genres", "playlist_tracks",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema, as stored (repeats kept)."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


# Tables that may hold a row twice; in all others every row is there once.
REPEATING = ("playlists", "playlist_tracks", "track_artists", "owners", "artist_genres")


def read_distinct(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table with every row once.

    Only the tables that may repeat rows are de-duplicated, on whole rows, so
    no key is hot there. What follows, a join on a hit track for one, then has
    a shuffle of its own, which adaptive execution can split.
    """
    df = read_table(spark, root, name)
    return df.distinct() if name in REPEATING else df


@dataclass
class Catalogue:
    """The stored catalogue tables, each as its distinct rows, loaded lazily."""

    spark: SparkSession
    root: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_distinct(self.spark, self.root, name)
        return self._cache[name]
