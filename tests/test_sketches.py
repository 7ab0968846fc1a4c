"""Approximate counts stay within their stated error of the exact ones."""

from tunefold import jobs
from tunefold.plans.reports import genre_occurrences
from tunefold.sources.tables import Catalogue, read_table


def test_approx_archive_stats_within_five_percent(spark, sf001, odd):
    for root in (sf001, odd):
        got = jobs.approx_archive_stats(spark, root).collect()[0]
        pt = read_table(spark, root, "playlist_tracks")
        ta = read_table(spark, root, "track_artists")
        exact = {
            "playlists": pt.select("id").distinct().count(),
            "tracks": pt.select("track_id").distinct().count(),
            "entries": pt.select("id", "track_id").distinct().count(),
            "artists": ta.select("artist_id").distinct().count(),
        }
        for k, v in exact.items():
            assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


def test_approx_top_genres_within_bounds(spark, sf001):
    got = {r.genre_name: r.occurrences for r in jobs.approx_top_genres(spark, sf001).collect()}
    counts = {r.genre_name: r.occurrences for r in genre_occurrences(Catalogue(spark, sf001), None).collect()}
    c10 = sorted(counts.values(), reverse=True)[9]
    for name, est in got.items():
        assert abs(est - counts[name]) <= 0.01 * counts[name]
    for name, c in counts.items():
        if c > 1.01 * c10:
            assert name in got
        if c < 0.99 * c10:
            assert name not in got
