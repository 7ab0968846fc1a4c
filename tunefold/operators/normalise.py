"""Flatten collected records into the archive's entity and link tables.

Every output is duplicate-free, as the archive requires.  Set-valued fields
become link tables through ``explode``; an empty set yields no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRACK_TABLE = ("id", "name", "album_id", "added", "duration_ms", "track_number", "explicit", "popularity")
PLAYLIST_TABLE = ("id", "name", "description", "owner_id", "public", "followers", "total_tracks")


def track_table(tracks: DataFrame) -> DataFrame:
    return tracks.select(*TRACK_TABLE).distinct()


def album_table(albums: DataFrame) -> DataFrame:
    return albums.select("id", "name", "tracks", "popularity").distinct()


def artist_table(artists: DataFrame) -> DataFrame:
    return artists.select("id", "name", "popularity", "followers").distinct()


def playlist_table(playlists: DataFrame) -> DataFrame:
    return playlists.select(*PLAYLIST_TABLE).distinct()


def owner_table(playlists: DataFrame) -> DataFrame:
    """Distinct (owner id, display name) pairs of the kept playlists."""
    return playlists.select(F.col("owner_id").alias("id"), F.col("owner_name").alias("name")).distinct()


def playlist_membership(playlist_tracks: DataFrame) -> DataFrame:
    """Distinct (playlist id, track id) of playlist track records, taken before tracks are merged."""
    return playlist_tracks.select(F.col("playlist_id").alias("id"), F.col("id").alias("track_id")).distinct()


def album_tracks(tracks: DataFrame) -> DataFrame:
    """(album id, track id) of every track; an unknown album is the empty string."""
    return tracks.select(F.col("album_id").alias("id"), F.col("id").alias("track_id")).distinct()


def album_artist_links(albums: DataFrame) -> DataFrame:
    return albums.select("id", F.explode("artist_ids").alias("artist_id")).distinct()


def track_artist_links(tracks: DataFrame) -> DataFrame:
    return tracks.select("id", F.explode("artist_ids").alias("artist_id")).distinct()


def artist_genre_links(artists: DataFrame, genres: DataFrame) -> DataFrame:
    """(artist id, genre id); the genre dictionary is joined by exact name."""
    pairs = artists.select("id", F.explode("genres").alias("name"))
    dictionary = genres.select(F.col("id").alias("genre_id"), "name")
    return pairs.join(dictionary, "name").select("id", "genre_id").distinct()


def account_roster_from_ids(owner_ids: DataFrame) -> DataFrame:
    """One ordinary account per distinct owner id, plus the admin account.

    Initial passwords are empty: no account is created with a guessable
    password.  An owner called 'admin' is represented by the admin row only.
    """
    ordinary = (owner_ids.select("id").distinct().filter(F.col("id") != "admin")
                .select("id", F.lit("").alias("password"), F.lit(False).alias("is_admin")))
    admin = ordinary.sparkSession.range(1).select(
        F.lit("admin").alias("id"), F.lit("").alias("password"), F.lit(True).alias("is_admin"))
    return ordinary.unionByName(admin)
