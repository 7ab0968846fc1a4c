"""Take a listener out of the archive, with everything that only their playlists brought in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunefold.operators.accounts import account_roster
from tunefold.session import written
from tunefold.sources.tables import CATALOGUE_TABLES, Catalogue


def _either() -> tuple[Column, Column]:
    return F.max("own").alias("own"), F.max("other").alias("other")


def only_needed_by(cat: Catalogue, playlists: DataFrame) -> dict[str, DataFrame]:
    """Ids of the tracks, albums and artists that the given ``playlists`` (``id``) need and no other playlist does.

    A playlist needs the tracks it holds, their artists and albums, and all tracks of these albums.
    """
    marked = playlists.select("id", F.lit(True).alias("_own"))
    own = F.coalesce("_own", F.lit(False))
    entries = cat.playlist_tracks.join(marked, "id", "left").select("track_id", own.alias("own"), (~own).alias("other"))
    held = written(entries.groupBy(F.col("track_id").alias("id")).agg(*_either()), "held")
    albums = written(cat.tracks.where("album_id != ''").join(held, "id").groupBy(F.col("album_id").alias("id")).agg(*_either()), "needed-albums")
    on_albums = cat.tracks.select(F.col("id").alias("track_id"), F.col("album_id").alias("id")).join(albums, "id").select(F.col("track_id").alias("id"), "own", "other")
    needed = {
        "tracks": held.unionByName(on_albums).groupBy("id").agg(*_either()), "albums": albums,
        "artists": cat.track_artists.join(held, "id").groupBy(F.col("artist_id").alias("id")).agg(*_either()),
    }
    return {name: written(ids.where("own and not other").select("id"), f"gone-{name}") for name, ids in needed.items()}


# Link tables whose rows go with the entity in their id column.
_GOES_WITH = {"tracks": "tracks", "albums": "albums", "artists": "artists", "track_artists": "tracks", "album_artists": "albums", "artist_genres": "artists"}


def without_listener(cat: Catalogue, user_id: str) -> dict[str, DataFrame]:
    """The ten tables without ``user_id``; ids are compared exactly, genres stay."""
    own = written(cat.playlists.where(F.col("owner_id") == F.lit(user_id)).select("id").distinct(), "own-playlists")
    gone = only_needed_by(cat, own)
    left = {name: getattr(cat, name).join(gone[ids], "id", "left_anti") for name, ids in _GOES_WITH.items()}
    left["playlists"] = cat.playlists.where(~F.col("owner_id").eqNullSafe(F.lit(user_id)))
    left["playlist_tracks"] = cat.playlist_tracks.join(own, "id", "left_anti")
    left["owners"] = cat.owners.where(~F.col("id").eqNullSafe(F.lit(user_id)))
    left["genres"] = cat.genres
    return {name: left[name].select(*getattr(cat, name).columns) for name in CATALOGUE_TABLES}


def removal_report(before: Catalogue, after: Catalogue) -> DataFrame:
    """Per table, also the album links and accounts that follow from the others, how many rows went and how many are left."""
    counts = None
    for name in (*CATALOGUE_TABLES, "album_tracks", "user_password"):
        sides = []
        for cat, side in ((before, 0), (after, 1)):
            rows = cat.tracks if name == "album_tracks" else account_roster(cat.owners) if name == "user_password" else getattr(cat, name)
            sides.append(rows.agg(F.count("*").alias("n")).select(F.lit(name).alias("table_name"), F.lit(side).alias("side"), "n"))
        counts = sides[0].union(sides[1]) if counts is None else counts.union(sides[0]).union(sides[1])
    kept = F.sum(F.when(F.col("side") == 1, F.col("n")))
    return counts.groupBy("table_name").agg((F.sum(F.when(F.col("side") == 0, F.col("n"))) - kept).alias("removed"), kept.alias("kept"))
