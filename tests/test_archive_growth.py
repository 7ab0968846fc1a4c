"""Merging archives, reporting from the warehouse, and recordings. All tracks are made up for the tests."""

from pyspark.sql import functions as F

from tunefold import jobs
from tunefold.operators.recordings import recording_groups
from tunefold.plans import chart, collection, merge, removal, reports
from tunefold.session import fresh_dir, written
from tunefold.sources.tables import SCHEMAS, Catalogue


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_merging_the_same_responses_again_changes_nothing(spark, odd):
    new = collection.stage_catalogue(spark, collection.read_responses(spark, f"{odd}/api_responses.parquet"), fresh_dir(spark, "collect"))
    folder = fresh_dir(spark, "archive")
    once = merge.merge_archive(Catalogue(spark, odd), new, folder)
    twice = merge.merge_archive(merge.open_catalogue(spark, folder), new, folder)
    for name in merge.CATALOGUE_TABLES:
        assert _rows(getattr(once, name)) == _rows(getattr(twice, name)), name


def test_fixed_reports_equal_the_single_ones(spark, odd):
    found = {}
    for row in jobs.warehouse_reports(spark, odd).collect():
        found.setdefault(row["report"], []).append(row)
    cat = Catalogue(spark, odd)
    user = reports.busiest_owner(cat.playlists)
    for name, one in (("user_top_genres", reports.user_top_genres(cat, user)), ("top_playlists", reports.top_playlists(cat)),
                      ("longest_albums", reports.longest_albums(cat)), ("missing_genres", reports.missing_genres(cat, user))):
        rows = sorted(found[name], key=lambda r: r["position"])
        assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
        assert [(r["name"], r["value"]) for r in rows] == [(r[0], float(r["occurrences"] if "genres" in name else r[1] if "albums" in name else r[2])) for r in one.collect()]
    assert {r["name"]: r["value"] for r in found["archive_stats"]} == reports.archive_stats(cat).first().asDict()


def test_report_cards_cover_every_collected_owner(spark, odd):
    cards = jobs.collect_and_report(spark, odd).collect()
    owners = {r["id"] for r in jobs.owner_table(spark, odd).collect()}
    assert len(cards) == len(owners) and {r["owner_id"] for r in cards} == owners
    assert all(r["entries"] >= 1 and r["top_genre"] != r["missing_genre"] or r["top_genre"] is None for r in cards)


def test_recordings_chain_by_length_and_artist(spark):
    tracks = [("a", "Song", 1000), ("b", " SONG ", 3000), ("c", "song", 5000), ("d", "song", 7001), ("e", "Sóng", 1000), ("f", "", 1000), ("g", "", 1000),
              ("h", "Duet", 9), ("i", "duet", 9), ("j", "Duet", 9)]
    credits = [*[(t, "x") for t in "abcdefg"], ("h", "x"), ("i", "x"), ("i", "y"), ("j", "y"), ("a", "x"), ("none", "x")]
    table = spark.createDataFrame([(i, n, "", None, ms, 1, False, 0) for i, n, ms in tracks], SCHEMAS["tracks"])
    found = recording_groups(table, spark.createDataFrame(credits, SCHEMAS["track_artists"]))
    assert _rows(found) == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1), ("e", "e", 1), ("f", "f", 1), ("g", "g", 1),
                            ("h", "h", 3), ("i", "h", 3), ("j", "h", 3)]
    assert recording_groups(table.where("false"), spark.createDataFrame(credits, SCHEMAS["track_artists"])).count() == 0


def _tables(cat):
    return {name: set(map(tuple, getattr(cat, name).collect())) for name in merge.CATALOGUE_TABLES}


def test_a_listener_leaves_with_what_only_they_brought(spark, odd):
    cat = Catalogue(spark, odd)
    user, other = [r[0] for r in cat.playlists.groupBy("owner_id").count().orderBy("count", "owner_id", ascending=[False, True]).select("owner_id").head(2)]
    folder = fresh_dir(spark, "archive")
    left = merge.store_catalogue(removal.without_listener(cat, user), folder)
    old, new = _tables(cat), _tables(left)

    own = {r[0] for r in old["playlists"] if r[3] == user}
    def needs(entries):
        held = {track for _, track in entries}
        albums = {r[2] for r in old["tracks"] if r[0] in held and r[2]}
        return {"tracks": held | {r[0] for r in old["tracks"] if r[2] in albums}, "albums": albums, "artists": {a for t, a in old["track_artists"] if t in held}}
    mine, theirs = needs([e for e in old["playlist_tracks"] if e[0] in own]), needs([e for e in old["playlist_tracks"] if e[0] not in own])
    for name, kind in (("tracks", "tracks"), ("albums", "albums"), ("artists", "artists"), ("track_artists", "tracks"), ("album_artists", "albums"), ("artist_genres", "artists")):
        assert new[name] == {r for r in old[name] if r[0] not in mine[kind] - theirs[kind]}, name
    assert new["playlists"] == {r for r in old["playlists"] if r[3] != user} and new["genres"] == old["genres"]
    assert new["owners"] == {r for r in old["owners"] if r[0] != user} and new["playlist_tracks"] == {r for r in old["playlist_tracks"] if r[0] not in own}

    report = {r["table_name"]: (r["removed"], r["kept"]) for r in removal.removal_report(cat, left).collect()}
    assert len(report) == 12 and all(report[name] == (len(old[name]) - len(new[name]), len(new[name])) for name in new) and report["user_password"][0] == 1
    again = removal.without_listener(merge.open_catalogue(spark, folder), user)
    assert {name: set(map(tuple, df.collect())) for name, df in again.items()} == new
    assert reports.user_top_genres(left, other).collect() == reports.user_top_genres(cat, other).collect()


def test_the_chart_changes_as_a_recount_does(spark, odd):
    """Playlists, credits and genres come and go; names and ids are made up."""
    cat = Catalogue(spark, odd)
    some = F.pmod(F.xxhash64("id"), F.lit(5))
    extra = spark.createDataFrame([(i, "a-new-genre") for i in (9001, 9002)], SCHEMAS["genres"])
    links = cat.artists.where(some == 1).select("id", F.lit(9001).cast("long").alias("genre_id"))
    changed = Catalogue(spark, "", {name: getattr(cat, name) for name in merge.CATALOGUE_TABLES} | {
        "playlists": cat.playlists.where(some != 2), "playlist_tracks": cat.playlist_tracks.where(some != 3).union(
            cat.playlist_tracks.where(some == 0).select("id", F.lit("t-new"))).distinct(),
        "track_artists": cat.track_artists.where(some != 4).union(cat.artists.where(some == 1).select(F.lit("t-new"), "id")),
        "genres": cat.genres.where("id % 7 != 0").union(extra), "artist_genres": cat.artist_genres.where(some != 0).union(links)})
    for old, new in ((cat, changed), (changed, cat), (cat, cat)):
        counts = [{r["genre_name"]: r["occurrences"] for r in reports.genre_occurrences(c, None).collect()} for c in (old, new)]
        found = chart.updated_chart(reports.genre_occurrences(old, None), chart.chart_change(old, new)).collect()
        assert {r["genre_name"]: (r["before"], r["after"]) for r in found} == {g: (counts[0].get(g, 0), counts[1].get(g, 0)) for g in {**counts[0], **counts[1]}}
        ranks = {r["genre_name"]: r["rank_after"] for r in found}
        assert all(ranks[g] == 1 + sum(m > n for m in counts[1].values()) for g, n in counts[1].items())
        assert all(ranks[g] is None for g in counts[0] if g not in counts[1])


def test_the_chart_joins_playlist_entries_once(spark, odd, monkeypatch):
    """The weights of tracks, artists and genres are each kept for the next step, and no step reads the entries' weights anew."""
    kept = []
    monkeypatch.setattr(chart, "written", lambda df, label: kept.append((label, df.columns)) or written(df, label))
    cat = Catalogue(spark, odd)
    assert chart.chart_change(cat, cat).count() == 0
    assert [columns for label, columns in kept if label == "weights"] == [["id", "w"], ["track_id", "w"], ["artist_id", "w"], ["genre_id", "w"]]


def test_chart_job_equals_a_recount_of_the_stored_archive(spark, odd):
    found = jobs.genre_chart(spark, odd)
    stored = merge.open_catalogue(spark, jobs._archive(spark))
    assert {(r["genre_name"], r["after"]) for r in found.where("after > 0").collect()} == {tuple(r) for r in reports.genre_occurrences(stored, None).collect()}
