"""Runnable jobs: each takes a session and the folder holding the stored tables.

These are the entry points a scheduler calls.  Each loads what it reads from
``root`` (Parquet tables named as in ``tunefold.sources.tables``), applies the
library function with its default parameters and returns a lazy DataFrame.
Per-listener reports default to the busiest listener (most playlists).
Sink jobs write under a fresh folder below the session's shared
``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefold.functions.text import clean_text as _clean
from tunefold.operators import accounts as AC
from tunefold.operators import companions as CP
from tunefold.operators import copies as CY
from tunefold.operators import curate as C
from tunefold.operators import extract as X
from tunefold.operators import normalise as N
from tunefold.operators import reach as RE
from tunefold.operators import recordings as RC
from tunefold.operators import responses as RS
from tunefold.operators import sketches as SK
from tunefold.plans import catalogue as K
from tunefold.plans import chart as CH
from tunefold.plans import collection as CO
from tunefold.plans import history as H
from tunefold.plans import merge as M
from tunefold.plans import refetch as RF
from tunefold.plans import removal as RM
from tunefold.plans import reports as R
from tunefold.plans import sharing as SH
from tunefold.plans import storage as ST
from tunefold.session import fresh_dir, run_concurrently, shared_root, written
from tunefold.sources import warehouse as W
from tunefold.sources.account_table import AccountTable
from tunefold.sources.archive import ARCHIVE_SCHEMAS
from tunefold.sources.tables import Catalogue, read_table
from tunefold.sources.versions import Versions
from tunefold.streaming import jobs as SJ


def _cat(spark: SparkSession, root: str) -> Catalogue:
    return Catalogue(spark, root)


def _input_key(spark: SparkSession, root: str, *tables: str, extra: str = "") -> str:
    """Stands for the files of some tables: once rows are added or replaced it is another, and what was kept under it starts anew."""
    parts = [root.rstrip("/"), extra]
    for table in tables:
        files = read_table(spark, root, table).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        parts += map(str, files.agg(F.count("*"), F.bit_xor(F.xxhash64(*files.columns))).first())
    return hashlib.md5("|".join(parts).encode()).hexdigest()[:16]


# ---------------------------------------------------------------- reports

def user_top_genres(spark: SparkSession, root: str) -> DataFrame:
    cat = _cat(spark, root)
    return R.user_top_genres(cat, R.busiest_owner(cat.playlists))


def others_top_genres(spark: SparkSession, root: str) -> DataFrame:
    cat = _cat(spark, root)
    return R.others_top_genres(cat, R.busiest_owner(cat.playlists))


def missing_genres(spark: SparkSession, root: str) -> DataFrame:
    cat = _cat(spark, root)
    return R.missing_genres(cat, R.busiest_owner(cat.playlists))


def track_suggestions(spark: SparkSession, root: str) -> DataFrame:
    cat = _cat(spark, root)
    return R.track_suggestions(cat, R.busiest_owner(cat.playlists))


def user_top_playlists(spark: SparkSession, root: str) -> DataFrame:
    cat = _cat(spark, root)
    return R.user_top_playlists(cat, R.busiest_owner(cat.playlists))


def top_playlists(spark: SparkSession, root: str) -> DataFrame:
    return R.top_playlists(_cat(spark, root))


def archive_stats(spark: SparkSession, root: str) -> DataFrame:
    return R.archive_stats(_cat(spark, root))


def longest_albums(spark: SparkSession, root: str) -> DataFrame:
    return R.longest_albums(_cat(spark, root))


def shortest_albums(spark: SparkSession, root: str) -> DataFrame:
    return R.shortest_albums(_cat(spark, root))


def explicit_by_owner(spark: SparkSession, root: str) -> DataFrame:
    return R.explicit_by_owner(_cat(spark, root))


def popularity_by_owner(spark: SparkSession, root: str) -> DataFrame:
    return R.popularity_by_owner(_cat(spark, root))


def album_completeness(spark: SparkSession, root: str) -> DataFrame:
    return R.album_completeness(_cat(spark, root))


def genre_coverage(spark: SparkSession, root: str) -> DataFrame:
    return R.genre_coverage(_cat(spark, root))


def owner_name_changes(spark: SparkSession, root: str) -> DataFrame:
    return R.owner_name_changes(_cat(spark, root))


def expected_track_count(spark: SparkSession, root: str) -> DataFrame:
    return R.expected_track_count(_cat(spark, root))


def all_users_top_genres(spark: SparkSession, root: str) -> DataFrame:
    return R.all_users_top_genres(_cat(spark, root))


def all_users_missing_genres(spark: SparkSession, root: str) -> DataFrame:
    return R.all_users_missing_genres(_cat(spark, root))


def all_users_track_suggestions(spark: SparkSession, root: str) -> DataFrame:
    return R.all_users_track_suggestions(_cat(spark, root))


def taste_matches(spark: SparkSession, root: str) -> DataFrame:
    cat = _cat(spark, root)
    return R.taste_matches(cat, R.busiest_owner(cat.playlists))


def taste_groups(spark: SparkSession, root: str) -> DataFrame:
    return R.taste_groups(_cat(spark, root))


def recording_groups(spark: SparkSession, root: str) -> DataFrame:
    cat = _cat(spark, root)
    return RC.recording_groups(cat.tracks, cat.track_artists)


def companion_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """For every listener the tracks that most often share playlists with those they have."""
    cat = _cat(spark, root)
    return CP.companion_suggestions(cat.playlists, written(cat.playlist_tracks, "entries"), cat.tracks)


def playlist_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which playlists hold nearly the same tracks as another one."""
    cat = _cat(spark, root)
    return CY.playlist_copies(cat.playlists, cat.playlist_tracks)


def owner_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.owner_summary(_cat(spark, root))


def unresolved_references(spark: SparkSession, root: str) -> DataFrame:
    return R.unresolved_references(_cat(spark, root))


# ---------------------------------------------------------------- landed responses


def _responses_path(root: str) -> str:
    return f"{root.rstrip('/')}/api_responses.parquet"


def _latest(spark: SparkSession, root: str) -> DataFrame:
    return RS.latest_responses(read_table(spark, root, "api_responses"))


def _items(spark: SparkSession, root: str) -> DataFrame:
    return RS.all_items(_latest(spark, root))


def _written_items(spark: SparkSession, root: str) -> DataFrame:
    """The flattened items as a written copy, for jobs that branch: responses are parsed once."""
    return written(_items(spark, root), "items", RS.ITEM_FOLDERS)


def latest_responses(spark: SparkSession, root: str) -> DataFrame:
    return _latest(spark, root)


def crawl_health(spark: SparkSession, root: str) -> DataFrame:
    return RS.crawl_health(read_table(spark, root, "api_responses"))


def flatten_pages(spark: SparkSession, root: str) -> DataFrame:
    return RS.as_text_items(RS.page_items(_items(spark, root)))


def flatten_batches(spark: SparkSession, root: str) -> DataFrame:
    return RS.as_text_items(RS.batch_items(_items(spark, root)))


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    pl = _cat(spark, root).playlists
    return pl.select("id", _clean("name").alias("name"), _clean("description").alias("description"))


def extract_playlists(spark: SparkSession, root: str) -> DataFrame:
    return X.extract_playlists(_items(spark, root))


def extract_playlist_tracks(spark: SparkSession, root: str) -> DataFrame:
    return X.extract_playlist_tracks(_items(spark, root))


def extract_album_tracks(spark: SparkSession, root: str) -> DataFrame:
    return X.extract_album_tracks(_items(spark, root))


def extract_albums(spark: SparkSession, root: str) -> DataFrame:
    return X.extract_albums(_items(spark, root))


def extract_artists(spark: SparkSession, root: str) -> DataFrame:
    return X.extract_artists(_items(spark, root))


def rejected_records(spark: SparkSession, root: str) -> DataFrame:
    latest = written(_latest(spark, root), "latest")
    return X.rejected_records(latest, written(RS.all_items(latest), "items", RS.ITEM_FOLDERS))


def owned_playlist_ids(spark: SparkSession, root: str) -> DataFrame:
    return X.owned_playlist_ids(_items(spark, root))


def select_playlists(spark: SparkSession, root: str) -> DataFrame:
    items = _written_items(spark, root)
    return C.select_playlists(X.owned_playlist_ids(items), X.extract_playlists(items))


def drop_empty_playlists(spark: SparkSession, root: str) -> DataFrame:
    items = _written_items(spark, root)
    playlists = X.extract_playlists(items)
    selected = C.select_playlists(X.owned_playlist_ids(items), playlists)
    return C.drop_empty_playlists(selected, playlists, X.extract_playlist_tracks(items))


def dedup_entities(spark: SparkSession, root: str) -> DataFrame:
    held = _cat(spark, root).artists
    return C.dedup_entities(held, X.extract_artists(_items(spark, root)), ("id", "name", "popularity", "followers"))


def merge_tracks(spark: SparkSession, root: str) -> DataFrame:
    items = _written_items(spark, root)
    return C.merge_tracks(X.extract_playlist_tracks(items), X.extract_album_tracks(items))


def _pending(spark: SparkSession, root: str) -> DataFrame:
    cat = _cat(spark, root)
    return C.pending_ids(cat.tracks, cat.albums, cat.track_artists, cat.album_artists, cat.artists)


def pending_ids(spark: SparkSession, root: str) -> DataFrame:
    return _pending(spark, root)


def batch_ids(spark: SparkSession, root: str) -> DataFrame:
    return C.batch_ids(_pending(spark, root))


def genre_dictionary(spark: SparkSession, root: str) -> DataFrame:
    return C.genre_dictionary(_written_items(spark, root))


def _collected(spark: SparkSession, root: str) -> K.CollectedCatalogue:
    """The catalogue of the landed responses; each job computes only the tables that it returns."""
    return K.build_catalogue_from(K.extract_records(_written_items(spark, root)))


def build_catalogue(spark: SparkSession, root: str) -> DataFrame:
    return _collected(spark, root).entities()


def entity_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write the album, artist, playlist and track tables; return the tracks."""
    found = _collected(spark, root)
    tables = {"album": N.album_table(found.albums), "artist": N.artist_table(found.artists),
              "playlist": N.playlist_table(found.playlists), "track": N.track_table(found.tracks)}
    return run_concurrently({name: partial(written, df, name) for name, df in tables.items()})["track"]


def owner_table(spark: SparkSession, root: str) -> DataFrame:
    return N.owner_table(_collected(spark, root).playlists)


def playlist_membership(spark: SparkSession, root: str) -> DataFrame:
    return N.playlist_membership(_collected(spark, root).playlist_tracks)


def album_artist_links(spark: SparkSession, root: str) -> DataFrame:
    return N.album_artist_links(_collected(spark, root).albums)


def track_artist_links(spark: SparkSession, root: str) -> DataFrame:
    return N.track_artist_links(_collected(spark, root).tracks)


def artist_genre_links(spark: SparkSession, root: str) -> DataFrame:
    found = _collected(spark, root)
    return N.artist_genre_links(found.artists, found.genres)


def refetch_plan(spark: SparkSession, root: str) -> DataFrame:
    """Requests still to send after a crawl: failed or missing pages, and objects never received."""
    latest = written(_latest(spark, root), "latest")
    items = written(RS.all_items(latest), "items", RS.ITEM_FOLDERS)
    pages = written(RS.page_status(latest).drop("items"), "pages")
    records = K.extract_records(items)
    selected = C.select_playlists(records.owned, records.playlists)
    return RF.refetch_plan(latest, pages, records, selected).union(RF.missing_seeds(items))


def crawl_reach(spark: SparkSession, root: str) -> DataFrame:
    """Whom a crawl reaches from the listener who follows most others, and who is not crawled yet."""
    links = written(RE.follows(_items(spark, root)), "follows")
    return RE.crawl_reach(read_table(spark, root, "api_responses"), links, RE.most_following(links))


def catalogue_history(spark: SparkSession, root: str) -> DataFrame:
    """Size of the collected catalogue at the end of every day; ``history.tracks_on`` reads the stored tracks of any of them."""
    responses = read_table(spark, root, "api_responses")
    items = written(H.dated_items(responses), "dated-items")
    return H.daily_counts(responses, items, _kept(H.dated_tracks(items), "track-history"))


def album_tracks(spark: SparkSession, root: str) -> DataFrame:
    tracks = _cat(spark, root).tracks
    return tracks.select(F.col("album_id").alias("id"), F.col("id").alias("track_id"))


# ---------------------------------------------------------------- accounts


def _roster(spark: SparkSession, root: str) -> DataFrame:
    return AC.account_roster(_cat(spark, root).owners)


def _account_requests(spark: SparkSession, root: str) -> DataFrame:
    return _cat(spark, root).account_requests


def account_roster(spark: SparkSession, root: str) -> DataFrame:
    return written(_roster(spark, root), "accounts")


def account_lookup(spark: SparkSession, root: str) -> DataFrame:
    return AC.account_lookup(_account_requests(spark, root), _roster(spark, root))


def _changed_accounts(spark: SparkSession, root: str, name: str, change) -> DataFrame:
    """The stored account table ``name`` after all requests of ``root``, each applied once however often the job runs.

    It starts from the roster of the same tables. The jobs below answer
    different questions about one list of requests, so each keeps its own table.
    """
    folder = f"{shared_root(spark)}/{name}-{_input_key(spark, root, 'owners', 'account_requests')}"
    return AccountTable(spark, folder, _roster(spark, root)).apply(_account_requests(spark, root), change)


def account_insert(spark: SparkSession, root: str) -> DataFrame:
    """Add accounts for create requests whose id is free; return the whole table."""
    return _changed_accounts(spark, root, "created-accounts", AC.account_insert)


def account_update(spark: SparkSession, root: str) -> DataFrame:
    """Replace the passwords of existing accounts; return the whole table."""
    return _changed_accounts(spark, root, "updated-accounts", AC.account_update)


def account_maintenance(spark: SparkSession, root: str) -> DataFrame:
    """Apply all requests in order of time and answer the lookups; return the whole table."""
    return _changed_accounts(spark, root, "accounts", AC.account_maintenance)


# ---------------------------------------------------------------- sketches

def approx_archive_stats(spark: SparkSession, root: str) -> DataFrame:
    # repeated rows cannot change a distinct count, so the tables are read as stored
    return SK.approx_archive_stats(read_table(spark, root, "playlist_tracks"),
                                   read_table(spark, root, "track_artists"))


def approx_top_genres(spark: SparkSession, root: str) -> DataFrame:
    cat = _cat(spark, root)
    return R.genre_occurrences(cat, None).orderBy(
        F.desc("occurrences"), F.asc_nulls_last("genre_name")).limit(R.DEFAULT_K)


# ---------------------------------------------------------------- archive and warehouse

def write_archive(spark: SparkSession, root: str) -> DataFrame:
    return ST.write_archive(ST.archive_tables(_cat(spark, root)), fresh_dir(spark, "archive"))


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    return ST.track_round_trip(_cat(spark, root).tracks, fresh_dir(spark, "archive"))


def _database() -> str:
    return f"music_{uuid.uuid4().hex[:10]}"


def columnar_tables(spark: SparkSession, root: str) -> DataFrame:
    return ST.columnar_tables(spark, ST.archive_tables(_cat(spark, root)), _database(),
                              fresh_dir(spark, "warehouse"))


def partitioned_playlists(spark: SparkSession, root: str) -> DataFrame:
    return ST.partitioned_playlists(spark, _cat(spark, root).playlists, _database(), fresh_dir(spark, "warehouse"))


def bucketed_tables(spark: SparkSession, root: str) -> DataFrame:
    cat = _cat(spark, root)
    return ST.bucketed_join(spark, cat.tracks, cat.playlist_tracks, _database(), fresh_dir(spark, "warehouse"))


def _warehouse(spark: SparkSession) -> str:
    """The folder of the one warehouse that the loading jobs replace and the reports read."""
    return f"{shared_root(spark)}/warehouse"


def reload_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Put the stored tables in force as the warehouse, in place of what was there; return the row counts."""
    database = W.reload_warehouse(spark, ST.archive_tables(_cat(spark, root)), _warehouse(spark))
    return W.stored_counts(spark, database, list(ARCHIVE_SCHEMAS))


def warehouse_reports(spark: SparkSession, root: str) -> DataFrame:
    """All fixed reports, general and for the busiest listener, from the newly loaded warehouse."""
    cat = W.warehouse_catalogue(spark, W.reload_warehouse(spark, ST.archive_tables(_cat(spark, root)), _warehouse(spark)))
    whole = W.with_whole_playlists(cat)
    return R.fixed_reports(whole, R.busiest_owner(whole.playlists), own=cat)


def _collected_warehouse(spark: SparkSession, root: str) -> Catalogue:
    """The landed responses collected to archive text and loaded into the warehouse from there."""
    archive = CO.run_collection(spark, CO.read_responses(spark, _responses_path(root)), fresh_dir(spark, "collect"))
    return W.warehouse_catalogue(spark, W.load_archive(spark, f"{archive}/music_data", _warehouse(spark)))


def collected_top_playlists(spark: SparkSession, root: str) -> DataFrame:
    """The busiest listener's playlists by popularity, read from that owner's partition of the collected warehouse."""
    cat = _collected_warehouse(spark, root)
    return R.user_top_playlists(cat, R.busiest_owner(cat.playlists))


def collect_and_report(spark: SparkSession, root: str) -> DataFrame:
    """From landed responses to one report card per listener, by way of archive text and warehouse."""
    return R.report_cards(W.with_whole_playlists(_collected_warehouse(spark, root)))


def _archive(spark: SparkSession) -> str:
    """The folder of the one stored archive that the jobs below replace; ``merge.open_catalogue`` reads it."""
    return f"{shared_root(spark)}/archive"


def _merged(spark: SparkSession, root: str, held: Catalogue) -> dict[str, DataFrame]:
    new = CO.stage_catalogue(spark, CO.read_responses(spark, _responses_path(root)), fresh_dir(spark, "collect"))
    return M.merge_catalogues(held, new)


def merge_archive(spark: SparkSession, root: str) -> DataFrame:
    """Merge a new collection into the stored archive; return each merged genre's artists and playlist entries."""
    return M.genre_reach(M.store_catalogue(_merged(spark, root, _cat(spark, root)), _archive(spark)))


def remove_listener(spark: SparkSession, root: str) -> DataFrame:
    """Take the busiest listener out of the stored archive; return how many rows of each table went and are left."""
    cat = _cat(spark, root)
    left = RM.without_listener(cat, R.busiest_owner(cat.playlists))
    return RM.removal_report(cat, M.store_catalogue(left, _archive(spark)))


def shareable_archive(spark: SparkSession, root: str) -> DataFrame:
    """Write a copy of the archive that does not tell who its listeners are; return its playlists."""
    return SH.shareable_archive(_cat(spark, root), "share", fresh_dir(spark, "shareable")).playlists


def _with_written_links(cat: Catalogue) -> Catalogue:
    """The same tables for a job that reads them again and again: repeated rows of the long link tables are taken out once."""
    return Catalogue(cat.spark, cat.root, {name: written(getattr(cat, name), name) for name in ("playlist_tracks", "track_artists", "artist_genres")})


def genre_chart(spark: SparkSession, root: str) -> DataFrame:
    """How each genre moved in the chart after a new collection came in and the busiest listener left."""
    cat = _with_written_links(_cat(spark, root))
    merged = M.store_catalogue(_merged(spark, root, cat), _archive(spark))
    left = M.store_catalogue(RM.without_listener(merged, R.busiest_owner(cat.playlists)), _archive(spark))
    return _kept(CH.updated_chart(R.genre_occurrences(cat, None), CH.chart_change(cat, left)), "genre-chart")


def _kept(df: DataFrame, name: str) -> DataFrame:
    """Make ``df`` the stored table ``name`` in place of the old one, once it is written."""
    versions = Versions(df.sparkSession, f"{shared_root(df.sparkSession)}/{name}")
    df.write.parquet(folder := versions.new_folder(name))
    versions.publish({name: folder})
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def upsert_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Add the tracks of new responses to the stored track table."""
    items = _written_items(spark, root)
    merged = C.merge_tracks(X.extract_playlist_tracks(items), X.extract_album_tracks(items))
    return _kept(C.upsert_tracks(_cat(spark, root).tracks, merged), "tracks")


# ---------------------------------------------------------------- collection


def collect_archive(spark: SparkSession, root: str) -> DataFrame:
    archive = CO.run_collection(spark, CO.read_responses(spark, _responses_path(root)), fresh_dir(spark, "collect"))
    return CO.archive_row_counts(spark, archive)


def _resume_dir(spark: SparkSession, root: str) -> str:
    """A work folder fixed by the input files and the parameters, where a restart finds its progress."""
    limits = f"{C.DEFAULT_PER_USER}|{C.DEFAULT_MIN_SIZE}|{C.DEFAULT_MAX_SIZE}|{CO.FORMAT_VERSION}"
    return f"{shared_root(spark)}/collect-resumable-{_input_key(spark, root, 'api_responses', extra=limits)}"


def resume_collection(spark: SparkSession, root: str) -> DataFrame:
    archive = CO.run_collection(spark, CO.read_responses(spark, _responses_path(root)), _resume_dir(spark, root))
    return CO.archive_row_counts(spark, archive)


def archive_manifest(spark: SparkSession, root: str) -> DataFrame:
    archive = CO.run_collection(spark, CO.read_responses(spark, _responses_path(root)), fresh_dir(spark, "collect"))
    return CO.read_manifest(spark, archive)


# ---------------------------------------------------------------- continuous jobs


def stream_crawl_health(spark: SparkSession, root: str) -> DataFrame:
    return SJ.stream_crawl_health(spark, _responses_path(root), fresh_dir(spark, "stream"))


def stream_rejections(spark: SparkSession, root: str) -> DataFrame:
    return SJ.stream_rejections(spark, _responses_path(root), fresh_dir(spark, "stream"))


def stream_track_catalogue(spark: SparkSession, root: str) -> DataFrame:
    return SJ.stream_track_catalogue(spark, _responses_path(root), fresh_dir(spark, "stream"))


def stream_adding_sessions(spark: SparkSession, root: str) -> DataFrame:
    return SJ.stream_adding_sessions(spark, _responses_path(root), fresh_dir(spark, "stream"))
