"""The requests still to send after a crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunefold.operators import responses as RS
from tunefold.operators.curate import drop_empty_playlists
from tunefold.plans.catalogue import ExtractedRecords


def missing_pages(pages: DataFrame, wanted: DataFrame) -> DataFrame:
    """Pages that are absent or not good, of all parents in ``pages`` and of those ``wanted`` (``kind``, ``id``).

    ``pages`` is ``responses.page_status``.  A parent's pages run to its last
    one if that is known, else to the page after the highest good one or to
    the highest landed one; a parent of which nothing landed has page 0.
    """
    landed = pages.where("parent_id is not null").groupBy("kind", F.col("parent_id").alias("id")).agg(
        F.coalesce(F.min("last_page"), F.greatest(F.max("page_no"), F.max(F.when(F.col("good"), F.col("page_no") + 1)))).alias("last"))
    parents = landed.join(wanted.distinct(), ["kind", "id"], "full").select("kind", "id", F.greatest(F.coalesce("last", F.lit(0)), F.lit(0)).alias("last"))
    expected = parents.select("kind", "id", F.explode(F.sequence(F.lit(0), "last")).alias("page_no"))
    known = pages.select("kind", F.col("parent_id").alias("id"), "page_no", "good", "status")
    return expected.join(known, ["kind", "id", "page_no"], "left").where(~F.coalesce("good", F.lit(False))).select("kind", "id", "page_no", "status")


def _unreceived(kind: str, ids: DataFrame, received: DataFrame) -> DataFrame:
    rows = ids.select("id").distinct().join(received.select("id"), "id", "left_anti")
    return rows.select(F.lit(kind).alias("kind"), "id", F.lit(None).cast("int").alias("page_no"), F.lit(None).cast("int").alias("status"))


def refetch_plan(latest: DataFrame, pages: DataFrame, records: ExtractedRecords, selected: DataFrame) -> DataFrame:
    """``kind``, ``id``, ``page_no`` and last ``status`` of every page or object that is failed or missing.

    Objects are asked for by id and have no page number.  ``records`` are those
    of the same responses, ``selected`` the playlists chosen from them.
    """
    kept = drop_empty_playlists(selected, records.playlists, records.playlist_tracks)
    entries = records.playlist_tracks.join(kept.select(F.col("id").alias("playlist_id")), "playlist_id", "left_semi")
    albums = entries.select(F.col("album_id").alias("id")).where("id != ''").distinct()
    artists = entries.select(F.explode("artist_ids").alias("id")).where("id != ''").distinct()
    wanted = selected.select(F.lit("playlist_tracks").alias("kind"), F.col("playlist_id").alias("id")).union(
        albums.select(F.lit("album_tracks").alias("kind"), "id"))

    first_pages = latest.where("kind = 'playlist' and page_no = 0").select(F.col("parent_id").alias("id"), F.col("status").alias("last_status"))
    playlists = _unreceived("playlist", records.owned.select(F.col("playlist_id").alias("id")), records.playlists).join(first_pages, "id", "left").select(
        "kind", "id", "page_no", F.col("last_status").alias("status"))
    objects = playlists.union(_unreceived("albums", albums, records.albums)).union(_unreceived("artists", artists, records.artists))
    return missing_pages(pages, wanted).union(objects)


def missing_seeds(items: DataFrame) -> DataFrame:
    """One row asking for the genre seeds if none was received."""
    seeds = RS.batch_items(items).where("kind = 'genre_seeds'").agg(F.count("*").alias("n"))
    return seeds.where("n = 0").select(
        F.lit("genre_seeds").alias("kind"), F.lit(None).cast("string").alias("id"), F.lit(None).cast("int").alias("page_no"), F.lit(None).cast("int").alias("status"))
