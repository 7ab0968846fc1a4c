"""Approximate answers that trade a small, bounded error for one cheap pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# HyperLogLog sketch size: 2^14 registers, relative standard error about 0.8%.
SKETCH_LG_K = 14


def _pair(a: str, b: str) -> Column:
    """An unambiguous single value for a pair of ids (length-prefixed concatenation)."""
    return F.concat(F.length(a).cast("string"), F.lit(":"), F.col(a), F.col(b))


def approx_archive_stats(playlist_tracks: DataFrame, track_artists: DataFrame) -> DataFrame:
    """Approximate distinct playlists, tracks, memberships and credited artists.

    One scan of each link table with mergeable HyperLogLog sketches (one binary
    buffer each), so only a few kilobytes per task cross the network and
    repeated rows cost nothing.  The sketches could be kept and merged with
    later ones to count a growing archive.
    """
    est = F.hll_sketch_estimate
    pt = playlist_tracks.agg(
        est(F.hll_sketch_agg("id", SKETCH_LG_K)).alias("playlists"),
        est(F.hll_sketch_agg("track_id", SKETCH_LG_K)).alias("tracks"),
        est(F.hll_sketch_agg(_pair("id", "track_id"), SKETCH_LG_K)).alias("entries"),
    )
    ta = track_artists.agg(est(F.hll_sketch_agg("artist_id", SKETCH_LG_K)).alias("artists"))
    return pt.crossJoin(ta).select(*[F.col(c).cast("long") for c in ("playlists", "tracks", "entries", "artists")])
