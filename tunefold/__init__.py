"""Playlist and music-catalogue analytics on Spark.

Landed web-API responses are turned into clean, de-duplicated tables of
playlists, tracks, albums, artists and genres; the tables are kept as
delimited archives or columnar warehouse tables; reports on taste,
popularity and suggestions run over them.  Every step is a DataFrame
transformation, so the same code runs on a laptop and on a cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session", "jobs"]
