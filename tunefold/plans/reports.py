"""Reports over the stored catalogue: taste, popularity, suggestions, sizes.

Every report is a function from DataFrames (and parameters) to a lazy
DataFrame.  Tables are taken as their distinct rows (see ``Catalogue``).

An *entry* is one playlist row joined to one playlist_tracks row, so a track in
three playlists counts three times.  The genre reports multiply entries by the
artists of each track and the genres of each artist; instead of materialising
that fan-out, entries are first counted per track (a map-side combined
aggregate that also absorbs a hit track present in a large share of all
playlists), and the weights are carried through the artist and genre joins and
re-aggregated after each.  The sums equal the joined-row counts exactly.

Means are computed from integer sums and rounded half up exactly, so the
result does not depend on summation order or partitioning.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunefold.functions.numeric import md5_order_key, round_half_up_ratio
from tunefold.operators.tastes import GROUPS
from tunefold.operators.tastes import taste_groups as group_tastes
from tunefold.session import materialize
from tunefold.sources.tables import Catalogue

DEFAULT_K = 10
DEFAULT_SEED = "tunefold"


# ---------------------------------------------------------------- helpers

def busiest_owner(playlists: DataFrame) -> str:
    """Owner id with the most distinct playlists (ties: smallest id).

    Used as the default listener of the per-listener reports.  Reads one row.
    """
    row = (
        playlists.select("id", "owner_id").distinct()
        .groupBy("owner_id").count()
        .orderBy(F.desc("count"), F.asc_nulls_last("owner_id"))
        .select("owner_id").first()
    )
    return row[0] if row else ""


def _entries_per_track(playlists: DataFrame, playlist_tracks: DataFrame, keep: Column | None,
                       keys: tuple[str, ...] = ()) -> DataFrame:
    """(keys..., track_id, w): number of entries per track among playlists passing ``keep``."""
    pl = playlists if keep is None else playlists.filter(keep)
    pl = pl.select("id", *keys)
    return (
        pl.join(playlist_tracks.select("id", "track_id"), "id")
        .groupBy(*keys, "track_id").agg(F.count(F.lit(1)).alias("w"))
    )


def _genre_weights(weighted: DataFrame, track_artists: DataFrame, artist_genres: DataFrame,
                   genres: DataFrame, keys: tuple[str, ...] = (), by_id: bool = False) -> DataFrame:
    """Carry per-track weights to genres: (keys..., genre_name[, genre_id], occurrences)."""
    ta = track_artists.select(F.col("id").alias("track_id"), "artist_id")
    by_artist = weighted.join(ta, "track_id").groupBy(*keys, "artist_id").agg(F.sum("w").alias("w"))
    ag = artist_genres.select(F.col("id").alias("artist_id"), "genre_id")
    by_genre = by_artist.join(ag, "artist_id").groupBy(*keys, "genre_id").agg(F.sum("w").alias("w"))
    g = genres.select(F.col("id").alias("genre_id"), F.col("name").alias("genre_name"))
    named = by_genre.join(g, "genre_id")
    group = (*keys, "genre_id", "genre_name") if by_id else (*keys, "genre_name")
    return named.groupBy(*group).agg(F.sum("w").cast("long").alias("occurrences"))


def _top(df: DataFrame, k: int, *order: Column) -> DataFrame:
    return df.orderBy(*order).limit(k)


def _ranked(df: DataFrame, part: str, k: int, *order: Column) -> DataFrame:
    """First k rows per ``part`` with rank 1..k.

    ``row_number() <= k`` is planned as a window group limit, which keeps only
    k rows per key on the map side before the shuffle, so one huge group does
    not land whole in one task.
    """
    w = Window.partitionBy(part).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


# ---------------------------------------------------------------- genre reports

def genre_occurrences(cat: Catalogue, keep: Column | None) -> DataFrame:
    """(genre_name, occurrences) over entries of playlists passing ``keep``, no limit."""
    weighted = _entries_per_track(cat.playlists, cat.playlist_tracks, keep)
    return _genre_weights(weighted, cat.track_artists, cat.artist_genres, cat.genres)


def user_top_genres(cat: Catalogue, user_id: str, k: int = DEFAULT_K) -> DataFrame:
    """A listener's k most frequent genres across the tracks of their playlists."""
    occ = genre_occurrences(cat, F.col("owner_id") == F.lit(user_id))
    return _top(occ, k, F.desc("occurrences"), F.asc_nulls_last("genre_name"))


def others_top_genres(cat: Catalogue, user_id: str, k: int = DEFAULT_K) -> DataFrame:
    """The k genres most frequent in playlists of everyone except the listener."""
    occ = genre_occurrences(cat, F.col("owner_id") != F.lit(user_id))
    return _top(occ, k, F.desc("occurrences"), F.asc_nulls_last("genre_name"))


def missing_genres(cat: Catalogue, user_id: str, k: int = DEFAULT_K) -> DataFrame:
    """Others' top k genres among names the listener never reaches."""
    others = genre_occurrences(cat, F.col("owner_id") != F.lit(user_id))
    own = genre_occurrences(cat, F.col("owner_id") == F.lit(user_id)).select("genre_name")
    return _top(others.join(own, "genre_name", "left_anti"), k,
                F.desc("occurrences"), F.asc_nulls_last("genre_name"))


def _suggestion_candidates(cat: Catalogue, top_genres: DataFrame) -> DataFrame:
    """(genre_id, genre_name, artist_id, artist_name, track_id, track_name) for the given genres.

    ``top_genres`` is a top-k result, so it is bounded by k rows and safe to broadcast.
    """
    ag = cat.artist_genres.select(F.col("id").alias("artist_id"), "genre_id")
    ar = cat.artists.select(F.col("id").alias("artist_id"), F.col("name").alias("artist_name"))
    ta = cat.track_artists.select(F.col("id").alias("track_id"), "artist_id")
    tr = (cat.tracks.filter(F.col("popularity") > 0)
          .select(F.col("id").alias("track_id"), F.col("name").alias("track_name")))
    return (
        ag.join(F.broadcast(top_genres.select("genre_id", "genre_name")), "genre_id")
        .join(ar, "artist_id")
        .join(ta, "artist_id")
        .join(tr, "track_id")
    )


SUGGESTION_COLUMNS = ("track_id", "artist_id", "genre_id", "track_name", "artist_name", "genre_name")


def track_suggestions(cat: Catalogue, user_id: str, seed: str = DEFAULT_SEED,
                      k: int = DEFAULT_K) -> DataFrame:
    """k repeatable pseudo-random tracks from the genres other listeners favour.

    The draw orders candidates by md5(seed:track:artist:genre), which any
    engine can repeat and which does not depend on partitioning.
    """
    weighted = _entries_per_track(cat.playlists, cat.playlist_tracks, F.col("owner_id") != F.lit(user_id))
    occ = _genre_weights(weighted, cat.track_artists, cat.artist_genres, cat.genres, by_id=True)
    top = _top(occ, DEFAULT_K, F.desc("occurrences"), F.asc_nulls_last("genre_name"), F.asc_nulls_last("genre_id"))
    cand = _suggestion_candidates(cat, top)
    key = md5_order_key(seed, F.col("track_id"), F.col("artist_id"), F.col("genre_id"))
    return (cand.withColumn("draw", key)
            .orderBy(*[F.asc_nulls_last(c) for c in ("draw", "track_id", "artist_id", "genre_id")]).limit(k)
            .select(*SUGGESTION_COLUMNS))


# ---------------------------------------------------------------- all listeners at once

def _owner_genres(cat: Catalogue, by_id: bool) -> DataFrame:
    weighted = _entries_per_track(cat.playlists, cat.playlist_tracks, None, keys=("owner_id",))
    return _genre_weights(weighted, cat.track_artists, cat.artist_genres, cat.genres,
                          keys=("owner_id",), by_id=by_id)


def all_users_top_genres(cat: Catalogue, k: int = DEFAULT_K) -> DataFrame:
    """Every listener's k most frequent genres in one job."""
    ranked = _ranked(_owner_genres(cat, False), "owner_id", k, F.desc("occurrences"), F.asc_nulls_last("genre_name"))
    return ranked.select("owner_id", F.col("rank").cast("int"), "genre_name", "occurrences")


def _first_missing(owner_genres: DataFrame, owners: DataFrame, totals: DataFrame,
                   key: tuple[str, ...], k: int, order: tuple[Column, ...]) -> DataFrame:
    """Per owner, the first k genres of the global ranking that the owner never reaches.

    For a genre the owner does not reach, "everyone else's" count equals the
    global count, so the answer is the first k entries of one global ranking
    with the owner's own genres skipped.  The owner's k answers lie among the
    first k + m global ranks, m being the number of genres the owner reaches,
    so each owner expands only k + m candidate ranks: linear in the input,
    with no owner-by-genre cross product.  The global ranking has one row per
    genre of the fixed-size genre dictionary.
    """
    ranked = totals.withColumn("g_rank", F.row_number().over(Window.orderBy(*order)))
    n_genres = ranked.agg(F.count(F.lit(1)).alias("n_genres"))
    own = owner_genres.select("owner_id", *key).join(ranked.select(*key, "g_rank"), list(key))
    m = own.groupBy("owner_id").agg(F.count(F.lit(1)).alias("m"))
    per_owner = (owners.join(m, "owner_id", "left").fillna(0, ["m"])
                 .crossJoin(n_genres)  # one row
                 .withColumn("g_rank", F.explode(F.sequence(F.lit(1), F.least(F.col("n_genres"),
                                                                                  F.col("m") + k))))
                 .filter(F.col("n_genres") > 0)
                 .select("owner_id", "g_rank"))
    missing = per_owner.join(own.select("owner_id", "g_rank"), ["owner_id", "g_rank"], "left_anti")
    first = _ranked(missing, "owner_id", k, F.asc_nulls_last("g_rank"))
    return first.join(ranked, "g_rank").drop("g_rank")


def all_users_missing_genres(cat: Catalogue, k: int = DEFAULT_K) -> DataFrame:
    """For every listener, the k genres others favour that the listener never plays."""
    og = materialize(_owner_genres(cat, False))  # feeds the totals, the ranking and the skip list
    totals = og.groupBy("genre_name").agg(F.sum("occurrences").cast("long").alias("occurrences"))
    owners = cat.playlists.select("owner_id").distinct()
    first = _first_missing(og, owners, totals, ("genre_name",), k,
                           (F.desc("occurrences"), F.asc_nulls_last("genre_name")))
    return first.select("owner_id", F.col("rank").cast("int"), "genre_name", "occurrences")


def all_users_track_suggestions(cat: Catalogue, seed: str = DEFAULT_SEED, k: int = DEFAULT_K) -> DataFrame:
    """track_suggestions for every listener in one job.

    Each listener's top genres are the best of (a) the genres they reach,
    with their own entries subtracted, and (b) the first genres of the global
    ranking they never reach.  The draw key does not depend on the listener, so
    only the first k candidates of each genre can ever be drawn: those are
    computed once per genre and each listener picks among at most k * k rows.
    """
    og = materialize(_owner_genres(cat, True))  # feeds the totals, both candidate sets and the skip list
    totals = og.groupBy("genre_id", "genre_name").agg(F.sum("occurrences").cast("long").alias("occurrences"))
    owners = cat.playlists.select("owner_id").distinct()
    order = (F.desc("occurrences"), F.asc_nulls_last("genre_name"), F.asc_nulls_last("genre_id"))
    unreached = _first_missing(og, owners, totals, ("genre_id", "genre_name"), DEFAULT_K, order).drop("rank")
    reached = (og.join(totals.withColumnRenamed("occurrences", "total"), ["genre_id", "genre_name"])
               .select("owner_id", "genre_id", "genre_name",
                       (F.col("total") - F.col("occurrences")).alias("occurrences"))
               .filter(F.col("occurrences") > 0))
    top = _ranked(reached.unionByName(unreached), "owner_id", DEFAULT_K, *order).drop("rank")

    cand = _suggestion_candidates_all(cat)
    key = md5_order_key(seed, F.col("track_id"), F.col("artist_id"), F.col("genre_id"))
    per_genre = _ranked(cand.withColumn("draw", key), "genre_id", k,
                        F.asc_nulls_last("draw"), F.asc_nulls_last("track_id"), F.asc_nulls_last("artist_id")).drop("rank")
    picks = top.select("owner_id", "genre_id").join(per_genre, "genre_id")
    ranked = _ranked(picks, "owner_id", k, F.asc_nulls_last("draw"), F.asc_nulls_last("track_id"), F.asc_nulls_last("artist_id"),
                     F.asc_nulls_last("genre_id"))
    return ranked.select("owner_id", F.col("rank").cast("int"), *SUGGESTION_COLUMNS)


def _suggestion_candidates_all(cat: Catalogue) -> DataFrame:
    ag = cat.artist_genres.select(F.col("id").alias("artist_id"), "genre_id")
    g = cat.genres.select(F.col("id").alias("genre_id"), F.col("name").alias("genre_name"))
    ar = cat.artists.select(F.col("id").alias("artist_id"), F.col("name").alias("artist_name"))
    ta = cat.track_artists.select(F.col("id").alias("track_id"), "artist_id")
    tr = (cat.tracks.filter(F.col("popularity") > 0)
          .select(F.col("id").alias("track_id"), F.col("name").alias("track_name")))
    return ag.join(g, "genre_id").join(ar, "artist_id").join(ta, "artist_id").join(tr, "track_id")


def taste_matches(cat: Catalogue, user_id: str) -> DataFrame:
    """How closely every other listener's taste in genres matches that of ``user_id``.

    ``similarity`` is the cosine of the two listeners' occurrences per genre
    name, ``shared_genres`` the number of names in both.  Listeners without
    genres have no row; there are no rows if ``user_id`` is one of them.
    """
    profiles = materialize(_owner_genres(cat, False).withColumn("n", F.col("occurrences").cast("double")))
    is_own = F.col("owner_id") == F.lit(user_id)
    own = profiles.where(is_own).select(F.col("genre_name").alias("own_name"), F.col("n").alias("own_n"))
    own_size = own.agg(F.sqrt(F.sum(F.col("own_n") * F.col("own_n"))).alias("own_size"))  # one row
    both = profiles.where(~is_own).join(own, F.col("genre_name").eqNullSafe(F.col("own_name")), "left")
    per_owner = both.groupBy("owner_id").agg(
        F.coalesce(F.sum(F.col("n") * F.col("own_n")), F.lit(0.0)).alias("product"), F.sqrt(F.sum(F.col("n") * F.col("n"))).alias("size"),
        F.count("own_n").alias("shared_genres"))
    return per_owner.crossJoin(own_size).where("own_size > 0").select(
        "owner_id", (F.col("product") / (F.col("size") * F.col("own_size"))).alias("similarity"), "shared_genres")


def taste_groups(cat: Catalogue, k: int = GROUPS) -> DataFrame:
    """All listeners in ``k`` groups of similar taste; see ``operators.tastes``."""
    return group_tastes(_owner_genres(cat, False), k)


def report_cards(cat: Catalogue) -> DataFrame:
    """Per owner id: the figures of ``owner_summary``, the top genre, and the top genre among others' that is missing."""
    first = F.col("rank") == 1
    top = all_users_top_genres(cat, 1).where(first).select("owner_id", F.col("genre_name").alias("top_genre"))
    missing = all_users_missing_genres(cat, 1).where(first).select("owner_id", F.col("genre_name").alias("missing_genre"))
    return owner_summary(cat).join(top, "owner_id", "left").join(missing, "owner_id", "left")


# ---------------------------------------------------------------- popularity and explicit reports

def _owner_track_weights(cat: Catalogue, keep: Column | None = None) -> DataFrame:
    return _entries_per_track(cat.playlists, cat.playlist_tracks, keep, keys=("owner_id",))


def explicit_by_owner(cat: Catalogue) -> DataFrame:
    """Explicit playlist entries per owner display name, ascending; every row."""
    w = _owner_track_weights(cat)
    explicit = cat.tracks.filter(F.col("explicit")).select(F.col("id").alias("track_id"))
    per_owner = w.join(explicit, "track_id").groupBy("owner_id").agg(F.sum("w").alias("n"))
    owners = cat.owners.select(F.col("id").alias("owner_id"), F.col("name").alias("owner_name"))
    return (per_owner.join(owners, "owner_id").groupBy("owner_name")
            .agg(F.sum("n").cast("long").alias("explicit_tracks"))
            .orderBy(F.asc_nulls_last("explicit_tracks"), F.asc_nulls_last("owner_name")))


def _popularity_sums(cat: Catalogue) -> DataFrame:
    """(owner_id, s, n): sum and count of popularity over entries with popularity > 0."""
    w = _owner_track_weights(cat)
    pop = cat.tracks.filter(F.col("popularity") > 0).select(F.col("id").alias("track_id"), "popularity")
    return (w.join(pop, "track_id").groupBy("owner_id")
            .agg(F.sum(F.col("w") * F.col("popularity")).alias("s"), F.sum("w").alias("n")))


def popularity_by_owner(cat: Catalogue) -> DataFrame:
    """Rounded mean popularity of playlist entries per owner display name."""
    owners = cat.owners.select(F.col("id").alias("owner_id"), F.col("name").alias("owner_name"))
    sums = (_popularity_sums(cat).join(owners, "owner_id").groupBy("owner_name")
            .agg(F.sum("s").alias("s"), F.sum("n").alias("n")))
    return sums.select("owner_name", round_half_up_ratio(F.col("s"), F.col("n")).alias("avg_popularity"))


def user_top_playlists(cat: Catalogue, user_id: str = "", k: int = DEFAULT_K) -> DataFrame:
    """Top k (playlist name, owner name) pairs by rounded mean popularity.

    An empty ``user_id`` ranks every playlist; otherwise only that owner's.
    """
    pl, entries = cat.playlists, cat.playlist_tracks.select("id", "track_id")
    if user_id != "":
        pl = pl.filter(F.col("owner_id") == F.lit(user_id))
        entries = entries.join(pl.select("id"), "id", "left_semi")  # popularity of this owner's entries only
    pop = cat.tracks.filter(F.col("popularity") > 0).select(F.col("id").alias("track_id"), "popularity")
    per_playlist = (entries.join(pop, "track_id")
                    .groupBy("id").agg(F.sum("popularity").alias("s"), F.count(F.lit(1)).alias("n")))
    per_name = (pl.select("id", F.col("name").alias("playlist_name"), "owner_id")
                .join(per_playlist, "id")
                .groupBy("playlist_name", "owner_id").agg(F.sum("s").alias("s"), F.sum("n").alias("n")))
    owners = cat.owners.select(F.col("id").alias("owner_id"), F.col("name").alias("owner_name"))
    grouped = (per_name.join(owners, "owner_id").groupBy("playlist_name", "owner_name")
               .agg(F.sum("s").alias("s"), F.sum("n").alias("n")))
    scored = grouped.select("playlist_name", "owner_name",
                            round_half_up_ratio(F.col("s"), F.col("n")).alias("avg_popularity"))
    return _top(scored, k, F.desc("avg_popularity"), F.asc_nulls_last("playlist_name"), F.asc_nulls_last("owner_name"))


def top_playlists(cat: Catalogue, k: int = DEFAULT_K) -> DataFrame:
    """The k playlist and owner name pairs with the highest rounded mean popularity."""
    return user_top_playlists(cat, "", k)


def owner_summary(cat: Catalogue) -> DataFrame:
    """Per owner id: playlists, entries, explicit entries and rounded mean popularity."""
    tr = cat.tracks.select(F.col("id").alias("track_id"), "explicit", "popularity")
    per_playlist = (
        cat.playlist_tracks.select("id", "track_id").join(tr, "track_id", "left")
        .groupBy("id").agg(
            F.count(F.lit(1)).alias("entries"),
            F.count(F.when(F.col("explicit"), 1)).alias("explicit_entries"),
            F.sum(F.when(F.col("popularity") > 0, F.col("popularity"))).alias("s"),
            F.count(F.when(F.col("popularity") > 0, 1)).alias("n"),
        )
    )
    per_owner_playlist = (cat.playlists.select("id", "owner_id").join(per_playlist, "id", "left")
                          .groupBy("owner_id", "id").agg(
                              F.sum("entries").alias("entries"), F.sum("explicit_entries").alias("explicit"),
                              F.sum("s").alias("s"), F.sum("n").alias("n")))
    per_owner = per_owner_playlist.groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("playlists"),
        F.coalesce(F.sum("entries"), F.lit(0)).cast("long").alias("entries"),
        F.coalesce(F.sum("explicit"), F.lit(0)).cast("long").alias("explicit_entries"),
        F.sum("s").alias("s"), F.sum("n").alias("n"),
    )
    return per_owner.select(
        "owner_id", F.col("playlists").cast("long"), "entries", "explicit_entries",
        F.when(F.col("n") > 0, round_half_up_ratio(F.col("s"), F.col("n"))).alias("avg_popularity"),
    )


# ---------------------------------------------------------------- album lengths and sizes

def _album_length_stats(cat: Catalogue) -> DataFrame:
    al = cat.albums.select(F.col("id").alias("album_id"), F.col("name").alias("album_name"))
    ms = F.col("duration_ms").cast("decimal(38,0)")
    # summed per album first: the many tracks of unknown album are one row when albums are joined
    per_album = cat.tracks.groupBy("album_id").agg(
        F.count("duration_ms").alias("n"), F.sum(ms).alias("s1"), F.sum(ms * ms).alias("s2"))
    g = (per_album.join(al, "album_id").groupBy("album_name")
         .agg(*[F.sum(c).alias(c) for c in ("n", "s1", "s2")])
         .withColumn("mean_ms", F.try_divide(F.col("s1").cast("double"), F.col("n"))))
    n = F.col("n").cast("decimal(38,0)")
    var_num = (n * F.col("s2") - F.col("s1") * F.col("s1")).cast("decimal(38,0)")
    var_den = (n * (n - 1) * F.lit(1000000)).cast("decimal(38,0)")
    return g.filter(F.col("n") > 0).select(
        "album_name", "mean_ms",
        round_half_up_ratio(F.col("s1"), n * 1000).alias("avg_length_s"),
        F.when(F.col("n") > 1, round_half_up_ratio(var_num, var_den)).alias("variance_s2"),
    )


def longest_albums(cat: Catalogue, k: int = DEFAULT_K) -> DataFrame:
    """Album names with the longest mean track length; rounded mean and sample variance in seconds."""
    return (_top(_album_length_stats(cat), k, F.desc("mean_ms"), F.asc_nulls_last("album_name"))
            .select("album_name", "avg_length_s", "variance_s2"))


def shortest_albums(cat: Catalogue, k: int = DEFAULT_K) -> DataFrame:
    """Album names with the shortest mean track length."""
    return (_top(_album_length_stats(cat), k, F.asc_nulls_last("mean_ms"), F.asc_nulls_last("album_name"))
            .select("album_name", "avg_length_s", "variance_s2"))


def archive_stats(cat: Catalogue) -> DataFrame:
    """One row: distinct playlist ids and the row counts of albums, artists, tracks, genres."""
    parts = [
        cat.playlists.agg(F.count_distinct("id").alias("playlists")),
        cat.albums.agg(F.count(F.lit(1)).alias("albums")),
        cat.artists.agg(F.count(F.lit(1)).alias("artists")),
        cat.tracks.agg(F.count(F.lit(1)).alias("tracks")),
        cat.genres.agg(F.count(F.lit(1)).alias("genres")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.crossJoin(p)  # one-row aggregates
    return out


def album_completeness(cat: Catalogue) -> DataFrame:
    """Per album: declared track count, tracks held for it, and how many are missing.

    Albums whose track pages were lost during collection show up with
    ``missing_tracks`` > 0.  Every album row is kept, also with no track held.
    """
    held = cat.tracks.groupBy(F.col("album_id").alias("id")).agg(F.count(F.lit(1)).alias("collected_tracks"))
    return (cat.albums.join(held, "id", "left")
            .select(F.col("id").alias("album_id"), F.col("name").alias("album_name"),
                    F.col("tracks").alias("declared_tracks"),
                    F.coalesce("collected_tracks", F.lit(0)).cast("long").alias("collected_tracks"))
            .withColumn("missing_tracks",
                        F.greatest(F.col("declared_tracks") - F.col("collected_tracks"), F.lit(0)).cast("long")))


def genre_coverage(cat: Catalogue) -> DataFrame:
    """How much of the catalogue and of the listening reaches at least one genre.

    One row: artists, artists with a genre of the dictionary, playlist entries,
    and entries whose track has an artist with such a genre.  Entries are
    counted per track first, so a hit track costs one row, not one per entry.
    """
    genre_artists = (cat.artist_genres.join(cat.genres.select(F.col("id").alias("genre_id")), "genre_id", "left_semi")
                     .select(F.col("id").alias("artist_id")).distinct())
    genre_tracks = (cat.track_artists.join(genre_artists, "artist_id", "left_semi")
                    .select(F.col("id").alias("track_id")).distinct())
    per_track = _entries_per_track(cat.playlists, cat.playlist_tracks, None)
    entries = per_track.agg(F.coalesce(F.sum("w"), F.lit(0)).cast("long").alias("entries"))
    covered = (per_track.join(genre_tracks, "track_id", "left_semi")
               .agg(F.coalesce(F.sum("w"), F.lit(0)).cast("long").alias("entries_with_genre")))
    artists = cat.artists.agg(F.count_distinct("id").alias("artists"))
    with_genre = (cat.artists.select("id").join(genre_artists.withColumnRenamed("artist_id", "id"), "id", "left_semi")
                  .agg(F.count_distinct("id").alias("artists_with_genre")))
    return (artists.crossJoin(with_genre).crossJoin(entries).crossJoin(covered)  # one-row aggregates
            .select("artists", "artists_with_genre", "entries", "entries_with_genre"))


def owner_name_changes(cat: Catalogue) -> DataFrame:
    """Owner ids seen under more than one display name, with the names in code-point order."""
    return (cat.owners.groupBy(F.col("id").alias("owner_id"))
            .agg(F.array_sort(F.collect_set("name")).alias("names"))  # names of one owner: a handful
            .withColumn("n_names", F.size("names"))
            .filter(F.col("n_names") > 1))


def expected_track_count(cat: Catalogue) -> DataFrame:
    """Plain sum of the albums' declared track counts."""
    return cat.albums.agg(F.sum("tracks").cast("long").alias("expected_tracks"))


# ---------------------------------------------------------------- referential health

# (referring table, column, target table, target column)
LINKS = (
    ("tracks", "album_id", "albums", "id"),
    ("playlist_tracks", "id", "playlists", "id"),
    ("playlist_tracks", "track_id", "tracks", "id"),
    ("track_artists", "id", "tracks", "id"),
    ("track_artists", "artist_id", "artists", "id"),
    ("album_artists", "id", "albums", "id"),
    ("album_artists", "artist_id", "artists", "id"),
    ("artist_genres", "id", "artists", "id"),
    ("artist_genres", "genre_id", "genres", "id"),
    ("playlists", "owner_id", "owners", "id"),
)


def unresolved_references(cat: Catalogue) -> DataFrame:
    """Per link column: referring rows, rows whose value matches no target, distinct such values."""
    out = None
    for table, col, target, tcol in LINKS:
        refs = getattr(cat, table).select(F.col(col).alias("ref"))
        if (table, col) == ("tracks", "album_id"):
            refs = refs.filter(F.col("ref") != "")
        per_ref = refs.groupBy("ref").agg(F.count(F.lit(1)).alias("w"))  # a hit track is one row from here on
        targets = getattr(cat, target).select(F.col(tcol).alias("target")).distinct()
        lost = F.col("target").isNull()
        part = per_ref.join(targets, F.col("ref") == F.col("target"), "left").agg(
            F.coalesce(F.sum("w"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.when(lost, F.col("w"))), F.lit(0)).alias("dangling_rows"),
            F.count(F.when(lost, F.col("ref"))).alias("dangling_ids"),
        ).select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "rows", "dangling_rows", "dangling_ids")
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- all fixed reports in one table

def _lines(report: str, df: DataFrame, ordered: bool = True, **columns: str) -> DataFrame:
    """A report as rows of ``fixed_reports``; ``columns`` says which of its columns go where.

    An ordered report is a top-k result: one partition, in its own order.
    """
    position = (F.monotonically_increasing_id() + 1 if ordered else F.lit(None)).cast("int").alias("position")
    wanted = {"name": "string", "detail": "string", "genre_name": "string", "value": "double", "variance_s2": "double"}
    return df.select(F.lit(report).alias("report"), position, *[
        (F.col(columns[c]) if c in columns else F.lit(None)).cast(kind).alias(c) for c, kind in wanted.items()])


def fixed_reports(cat: Catalogue, user_id: str, seed: str = "weekly", own: Catalogue | None = None) -> DataFrame:
    """All general reports and those for one listener: ``report``, ``position`` and its values in common columns.

    Reports on the listener's playlists alone read them from ``own``, where they may be stored by owner.
    """
    own = own or cat
    counts = archive_stats(cat)
    stats = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in counts.columns])).alias("s")).select("s.*")
    genres = {"name": "genre_name", "value": "occurrences"}
    lengths = {"name": "album_name", "value": "avg_length_s", "variance_s2": "variance_s2"}
    playlists = {"name": "playlist_name", "detail": "owner_name", "value": "avg_popularity"}
    parts = [
        _lines("archive_stats", stats, False, name="name", value="value"),
        _lines("longest_albums", longest_albums(cat), **lengths),
        _lines("shortest_albums", shortest_albums(cat), **lengths),
        _lines("explicit_by_owner", explicit_by_owner(cat), False, name="owner_name", value="explicit_tracks"),
        _lines("popularity_by_owner", popularity_by_owner(cat), False, name="owner_name", value="avg_popularity"),
        _lines("top_playlists", top_playlists(cat), **playlists),
        _lines("user_top_playlists", user_top_playlists(own, user_id), **playlists),
        _lines("user_top_genres", user_top_genres(own, user_id), **genres),
        _lines("others_top_genres", others_top_genres(cat, user_id), **genres),
        _lines("missing_genres", missing_genres(cat, user_id), **genres),
        _lines("track_suggestions", track_suggestions(cat, user_id, seed), name="track_name", detail="artist_name", genre_name="genre_name"),
    ]
    return reduce(DataFrame.unionByName, parts)
