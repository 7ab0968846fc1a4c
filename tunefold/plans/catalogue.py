"""Fixed-depth catalogue expansion from crawled users, and the archive tables made from it.

Users -> their selected playlists -> those playlists' tracks -> the albums and
artists those tracks reference -> every track of the referenced albums.  Each
level is a semi-join on the previous one; there is no iteration, so the plan
is one DAG that Spark can schedule and re-run as a whole.  Artists are those
of playlist tracks only; album and album-track artists are linked but not
collected (they show up as pending ids instead).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunefold.operators import curate as C
from tunefold.operators import extract as X
from tunefold.operators import normalise as N
from tunefold.operators import responses as RS


@dataclass
class CollectedCatalogue:
    """The collected records, before they are flattened into archive tables."""

    playlists: DataFrame        # extract_playlists columns, kept playlists only
    playlist_tracks: DataFrame  # extract_playlist_tracks rows of kept playlists
    albums: DataFrame           # first album record per referenced id (with artist_ids)
    album_tracks: DataFrame     # extract_album_tracks rows of referenced albums
    tracks: DataFrame           # merge_tracks of the two track sources
    artists: DataFrame          # first artist record per referenced id (with genres)
    genre_names: DataFrame      # seeds and kept artists' genres

    @cached_property
    def genres(self) -> DataFrame:
        """(id, name) of the genres, numbered by name when first asked for."""
        return C.number_genres(self.genre_names)

    def entities(self) -> DataFrame:
        """(entity, id) rows; a genre's id is its name."""
        parts = [
            self.playlists.select(F.lit("playlist").alias("entity"), "id"),
            self.albums.select(F.lit("album").alias("entity"), "id"),
            self.tracks.select(F.lit("track").alias("entity"), "id"),
            self.artists.select(F.lit("artist").alias("entity"), "id"),
            self.genre_names.where("name != ''").distinct().select(F.lit("genre").alias("entity"), F.col("name").alias("id")),
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def tables(self) -> dict[str, DataFrame]:
        """The twelve archive tables, each duplicate-free, in archive column order."""
        owners = N.owner_table(self.playlists)
        return {
            "genre": self.genres.select("id", "name"),
            "album": N.album_table(self.albums),
            "artist": N.artist_table(self.artists),
            "playlist": N.playlist_table(self.playlists),
            "track": N.track_table(self.tracks),
            "owner": owners,
            "playlist_tracks": N.playlist_membership(self.playlist_tracks),
            "album_tracks": N.album_tracks(self.tracks),
            "album_artists": N.album_artist_links(self.albums),
            "track_artists": N.track_artist_links(self.tracks),
            "artist_genres": N.artist_genre_links(self.artists, self.genres),
            "user_password": N.account_roster_from_ids(owners.select("id")),
        }


@dataclass
class ExtractedRecords:
    """Every typed record of the landed responses, before selection."""

    owned: DataFrame            # owned_playlist_ids
    playlists: DataFrame        # extract_playlists
    playlist_tracks: DataFrame  # extract_playlist_tracks
    albums: DataFrame           # extract_albums
    album_tracks: DataFrame     # extract_album_tracks
    artists: DataFrame          # extract_artists
    seeds: DataFrame            # cleaned genre seed names

    NAMES = ("owned", "playlists", "playlist_tracks", "albums", "album_tracks", "artists", "seeds")

    def frames(self) -> dict[str, DataFrame]:
        return {n: getattr(self, n) for n in self.NAMES}


def extract_records(items: DataFrame, min_size: int = C.DEFAULT_MIN_SIZE) -> ExtractedRecords:
    """Every record kind from the flattened items (``responses.all_items``)."""
    return ExtractedRecords(
        owned=X.owned_playlist_ids(items, min_size),
        playlists=X.extract_playlists(items),
        playlist_tracks=X.extract_playlist_tracks(items),
        albums=X.extract_albums(items),
        album_tracks=X.extract_album_tracks(items),
        artists=X.extract_artists(items),
        seeds=C.seed_genres(items),
    )


def build_catalogue_from(rec: ExtractedRecords, per_user: int = C.DEFAULT_PER_USER,
                         min_size: int = C.DEFAULT_MIN_SIZE,
                         max_size: int = C.DEFAULT_MAX_SIZE) -> CollectedCatalogue:
    selected = C.select_playlists(rec.owned, rec.playlists, per_user, min_size, max_size)
    kept = C.drop_empty_playlists(selected, rec.playlists, rec.playlist_tracks)
    ptracks = rec.playlist_tracks.join(kept.select(F.col("id").alias("playlist_id")), "playlist_id", "left_semi")

    album_ids = ptracks.select(F.col("album_id").alias("id")).filter(F.col("id") != "").distinct()
    album_recs = C.first_per_key(rec.albums, "id", [F.col("page_no"), F.col("pos")],
                                 ["id", "name", "tracks", "popularity", "artist_ids"])
    albums = album_recs.join(album_ids, "id", "left_semi")
    atracks = rec.album_tracks.join(album_ids.select(F.col("id").alias("album_id")), "album_id", "left_semi")
    tracks = C.merge_tracks(ptracks, atracks)

    artist_ids = ptracks.select(F.explode("artist_ids").alias("id")).distinct()
    artist_recs = C.first_per_key(rec.artists, "id", [F.col("page_no"), F.col("pos")],
                                  ["id", "name", "popularity", "followers", "genres"])
    artists = artist_recs.join(artist_ids, "id", "left_semi")

    if rec.seeds.isEmpty():
        raise C.EmptySeedList("the genre seed list is empty or missing")
    names = rec.seeds.unionByName(artists.select(F.explode("genres").alias("name")))
    return CollectedCatalogue(kept, ptracks, albums, atracks, tracks, artists, names)


def build_catalogue(latest: DataFrame, per_user: int = C.DEFAULT_PER_USER,
                    min_size: int = C.DEFAULT_MIN_SIZE, max_size: int = C.DEFAULT_MAX_SIZE) -> CollectedCatalogue:
    """Expand from the crawled users of the landed responses to the full catalogue."""
    return build_catalogue_from(extract_records(RS.all_items(latest), min_size), per_user, min_size, max_size)
