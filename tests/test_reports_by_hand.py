"""Reports over a small made-up catalogue whose results were worked out by hand."""

import pytest

from tunefold.plans import reports as R
from tunefold.sources.tables import SCHEMAS, Catalogue

ROWS = {
    "genres": [(1, "pop"), (2, "rock"), (3, "jazz"), (4, "unused")],
    "owners": [("u1", "Ann"), ("u2", "Ann"), ("u3", "Bo")],  # two owners share a name
    "playlists": [("p1", "Mix", "", "u1", True, 0, 2), ("p2", "Mix", None, "u2", True, 0, 2), ("p3", "Hits", "", "u3", True, 0, 3)],
    "tracks": [
        ("t1", "One", "al1", None, 1000, 1, True, 50), ("t2", "Two", "al1", None, 2000, 2, False, 51),
        ("t3", "Three", "al2", None, 4000, 1, True, -1), ("t4", "Four", "", None, 9000, 1, False, 0),
        ("t5", "Five", "al3", None, 2500, 1, None, 11),
    ],
    "albums": [("al1", "Blue", 2, 1), ("al2", "Blue", 1, 1), ("al3", "Red", 5, 1)],
    "artists": [("a1", "A", 1, 1), ("a2", "B", 1, 1), ("a3", "C", 1, 1)],
    "track_artists": [("t1", "a1"), ("t2", "a1"), ("t2", "a2"), ("t3", "a2"), ("t5", "a3"), ("t5", "gone")],
    "album_artists": [("al1", "a1")],
    "artist_genres": [("a1", 1), ("a1", 2), ("a2", 2), ("a3", 3)],
    "playlist_tracks": [("p1", "t1"), ("p1", "t2"), ("p2", "t1"), ("p2", "t3"), ("p3", "t1"), ("p3", "t5"), ("p3", "gone")],
}


@pytest.fixture(scope="module")
def cat(spark):
    return Catalogue(spark, "", {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in ROWS.items()})


def got(df):
    return [tuple(row) for row in df.collect()]


def test_genres_count_every_artist_and_genre_of_every_entry(cat):
    assert got(R.user_top_genres(cat, "u1")) == [("rock", 3), ("pop", 2)]
    assert got(R.user_top_genres(cat, "u1", k=1)) == [("rock", 3)]
    assert got(R.others_top_genres(cat, "u1")) == [("rock", 3), ("pop", 2), ("jazz", 1)]
    assert got(R.missing_genres(cat, "u1")) == [("jazz", 1)]


def test_genre_ties_break_by_name(cat):
    assert got(R.user_top_genres(cat, "u3")) == [("jazz", 1), ("pop", 1), ("rock", 1)]


def test_suggestions_are_known_popular_tracks_of_others_genres(cat):
    found = R.track_suggestions(cat, "u1").select("track_id", "artist_id", "genre_name")
    assert sorted(got(found)) == [
        ("t1", "a1", "pop"), ("t1", "a1", "rock"), ("t2", "a1", "pop"), ("t2", "a1", "rock"), ("t2", "a2", "rock"), ("t5", "a3", "jazz")]


def test_sizes(cat):
    assert got(R.archive_stats(cat)) == [(3, 3, 3, 5, 4)]
    assert got(R.expected_track_count(cat)) == [(8,)]


def test_owners_of_one_name_are_counted_together(cat):
    assert got(R.explicit_by_owner(cat)) == [("Bo", 1), ("Ann", 3)]


def test_mean_popularity_leaves_out_unknown_and_rounds_halves_up(cat):
    # Ann: (50 + 51 + 50) / 3; Bo: (50 + 11) / 2 = 30.5
    assert sorted(got(R.popularity_by_owner(cat))) == [("Ann", 50), ("Bo", 31)]
    assert got(R.top_playlists(cat)) == [("Mix", "Ann", 50), ("Hits", "Bo", 31)]
    assert got(R.user_top_playlists(cat, "u1")) == [("Mix", "Ann", 51)]  # 50.5


def test_album_lengths_merge_albums_of_one_name(cat):
    # Blue: 1, 2 and 4 s, mean 2.33, variance 2.33; Red: 2.5 s, one track and so no variance
    assert got(R.longest_albums(cat)) == [("Red", 3, None), ("Blue", 2, 2)]
    assert got(R.shortest_albums(cat)) == [("Blue", 2, 2), ("Red", 3, None)]
