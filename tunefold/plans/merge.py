"""Grow a stored archive by a new collection."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefold.operators.curate import number_genres
from tunefold.session import run_concurrently, written
from tunefold.sources.tables import CATALOGUE_TABLES, SCHEMAS, Catalogue
from tunefold.sources.versions import Versions
from tunefold.sources.warehouse import CATALOGUE_NAMES

ENTITIES = ("albums", "artists", "playlists", "tracks")
LINKS = ("owners", "album_artists", "playlist_tracks", "track_artists")


def merged_genres(held: DataFrame, new: DataFrame) -> DataFrame:
    """Held genres with their ids, then names not held, numbered on from the highest id in order of name."""
    unknown = number_genres(new.select("name").join(held.select("name"), "name", "left_anti"))
    highest = held.agg(F.coalesce(F.max("id"), F.lit(0)).alias("highest"))  # one row
    return held.select("id", "name").union(unknown.crossJoin(highest).select(F.col("id") + F.col("highest"), "name"))


def merge_catalogues(held: Catalogue, new: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The ten catalogue tables of both; ``new`` holds archive tables under their archive names.

    A held entity beats a new one of the same id.  Every archive numbers its
    genres on its own, so they are matched by name; a name held under several
    ids gives new links the lowest.
    """
    fresh = {name: new[stored].select(*SCHEMAS[name].names) for name, stored in CATALOGUE_NAMES.items()}
    genres = written(merged_genres(held.genres, fresh["genres"]), "genres")
    ids = genres.groupBy("name").agg(F.min("id").alias("merged_id"))
    renumbered = fresh["genres"].join(ids, "name").select(F.col("id").alias("genre_id"), "merged_id")
    genre_links = fresh["artist_genres"].join(renumbered, "genre_id").select("id", F.col("merged_id").alias("genre_id"))
    merged = {"genres": genres, "artist_genres": held.artist_genres.union(genre_links).distinct()}
    for name in ENTITIES:
        rows = getattr(held, name)
        merged[name] = rows.union(fresh[name].join(rows.select("id"), "id", "left_anti").select(*rows.columns))
    for name in LINKS:
        merged[name] = getattr(held, name).union(fresh[name]).distinct()
    return merged


def store_catalogue(tables: dict[str, DataFrame], folder: str) -> Catalogue:
    """Make the ten tables the stored archive below ``folder``, in place of what was there, and open it.

    They come into force together once all are written; a failure leaves the old archive as it was.
    """
    spark = tables["genres"].sparkSession
    versions = Versions(spark, folder)
    before, state = versions.number(), {name: versions.new_folder(name) for name in CATALOGUE_TABLES}
    run_concurrently({name: partial(tables[name].write.parquet, state[name]) for name in CATALOGUE_TABLES})
    versions.publish(state, before)
    return _opened(spark, state)


def open_catalogue(spark: SparkSession, folder: str) -> Catalogue:
    """The archive in force below ``folder``, to report from or to go on with."""
    return _opened(spark, Versions(spark, folder).read())


def _opened(spark: SparkSession, state: dict[str, str]) -> Catalogue:
    return Catalogue(spark, "", {name: spark.read.schema(SCHEMAS[name]).parquet(path) for name, path in state.items()})


def merge_archive(held: Catalogue, new: dict[str, DataFrame], folder: str) -> Catalogue:
    """Merge and make the result the stored archive below ``folder``; see ``merge_catalogues``."""
    return store_catalogue(merge_catalogues(held, new), folder)


def genre_reach(cat: Catalogue) -> DataFrame:
    """Per genre its artists and the playlist entries whose track has such an artist."""
    artists = cat.artist_genres.groupBy(F.col("genre_id").alias("id")).agg(F.count_distinct(F.col("id")).alias("artists"))
    weights = cat.playlist_tracks.groupBy("track_id").agg(F.count("*").alias("entries"))  # a hit track is one row from here on
    credits = cat.track_artists.select(F.col("id").alias("track_id"), "artist_id")
    links = cat.artist_genres.select(F.col("id").alias("artist_id"), "genre_id")
    reached = credits.join(links, "artist_id").select("track_id", "genre_id").distinct()
    entries = reached.join(weights, "track_id").groupBy(F.col("genre_id").alias("id")).agg(F.sum("entries").alias("entries"))
    return cat.genres.join(artists, "id", "left").join(entries, "id", "left").select(
        "id", "name", F.coalesce("artists", F.lit(0)).cast("long").alias("artists"), F.coalesce("entries", F.lit(0)).cast("long").alias("entries"))
