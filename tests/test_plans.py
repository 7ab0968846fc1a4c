"""Plan properties: no Python in any job, filters and projections reach the scan."""

import pytest

from tunefold import jobs

PLANNED = ["user_top_genres", "others_top_genres", "missing_genres", "track_suggestions", "archive_stats",
           "longest_albums", "explicit_by_owner", "popularity_by_owner", "top_playlists", "user_top_playlists",
           "all_users_top_genres", "all_users_missing_genres", "all_users_track_suggestions", "owner_summary",
           "unresolved_references", "approx_archive_stats", "crawl_health", "flatten_pages", "flatten_batches",
           "extract_playlists", "extract_playlist_tracks", "extract_album_tracks", "extract_albums",
           "extract_artists", "rejected_records", "merge_tracks", "pending_ids", "batch_ids", "account_lookup"]


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_in_plan(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_owner_filter_and_pruned_columns_reach_the_scan(spark, sf001):
    plan = jobs.user_top_genres(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(owner_id), EqualTo(owner_id," in plan
    assert "ReadSchema: struct<id:string,artist_id:string>" in plan
