"""Typed records from flattened API items, and the reasons records are dropped.

Each record kind has a list of required fields (path, JSON type).  A record is
kept only when every required field is present, non-null and of its type; a
number must also truncate into the INT range.  The same list produces the
quarantine reason, so what is extracted and what is rejected can never drift
apart: every item of a good page is either kept or rejected.

The required fields are taken out of a record once, in one pass over its
objects; validity, reason and typed values all read them from there.  Objects
and arrays are told by whether they can be taken apart, so no type description
of all that they hold is ever built.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunefold.functions import json as J
from tunefold.functions.text import clean_text, instant, trim_control
from tunefold.operators import responses as RS

STRING, NUMBER, BOOLEAN, OBJECT, ARRAY, PRESENT = "string", "number", "boolean", "object", "array", "present"


@dataclass(frozen=True)
class Required:
    label: str   # dotted path from the record, as reported
    path: str    # variant path
    kind: str
    parent: str | None = None  # label of an enclosing required object, if any


PLAYLIST = (
    Required("id", "$.id", STRING), Required("name", "$.name", STRING),
    Required("description", "$.description", STRING),
    Required("owner.id", "$.owner.id", STRING), Required("owner.display_name", "$.owner.display_name", STRING),
    Required("public", "$.public", BOOLEAN),
    Required("followers.total", "$.followers.total", NUMBER), Required("tracks.total", "$.tracks.total", NUMBER),
)
PLAYLIST_TRACK = (
    Required("added_at", "$.added_at", STRING), Required("track", "$.track", OBJECT),
    Required("track.id", "$.track.id", STRING, "track"), Required("track.name", "$.track.name", STRING, "track"),
    Required("track.duration_ms", "$.track.duration_ms", NUMBER, "track"),
    Required("track.track_number", "$.track.track_number", NUMBER, "track"),
    Required("track.popularity", "$.track.popularity", NUMBER, "track"),
    Required("track.explicit", "$.track.explicit", BOOLEAN, "track"),
    Required("track.artists", "$.track.artists", PRESENT, "track"),
    Required("track.album", "$.track.album", PRESENT, "track"),
)
ALBUM_TRACK = (
    Required("id", "$.id", STRING), Required("name", "$.name", STRING), Required("artists", "$.artists", ARRAY),
    Required("duration_ms", "$.duration_ms", NUMBER), Required("track_number", "$.track_number", NUMBER),
    Required("explicit", "$.explicit", BOOLEAN),
)
ALBUM = (
    Required("id", "$.id", STRING), Required("name", "$.name", STRING),
    Required("total_tracks", "$.total_tracks", NUMBER), Required("popularity", "$.popularity", NUMBER),
    Required("artists", "$.artists", PRESENT),
)
ARTIST = (
    Required("id", "$.id", STRING), Required("name", "$.name", STRING), Required("genres", "$.genres", ARRAY),
    Required("popularity", "$.popularity", NUMBER), Required("followers.total", "$.followers.total", NUMBER),
)
SPECS = {"playlist": PLAYLIST, "playlist_tracks": PLAYLIST_TRACK, "album_tracks": ALBUM_TRACK,
         "albums": ALBUM, "artists": ARTIST}

# Keys that must be present but may be JSON null: an artist list is null or an
# array; an album is null, or an object whose id is present and null or a string.
_MAY_BE_NULL_ARRAY = ("artists", "track.artists")
_HAS_ID = ("track.album",)


def _shape(spec: tuple[Required, ...]) -> str:
    """The objects that hold the required fields, as a type whose fields are JSON values."""
    tree: dict = {}
    for r in spec:
        *objects, leaf = r.path.removeprefix("$.").split(".")
        node = tree
        for name in objects:
            node = node.setdefault(name, {})
        node.setdefault(leaf, {} if r.kind == OBJECT else None)

    def ddl(node: dict | None) -> str:
        return "variant" if node is None else f"struct<{','.join(f'{name}:{ddl(sub)}' for name, sub in node.items())}>"

    return ddl(tree)


def _field(path: str) -> Column:
    """The required field at ``path``: NULL when absent; an object also when it is something else."""
    return F.col(f"_fields.{path.removeprefix('$.')}")


def _field_ok(r: Required) -> Column:
    v = _field(r.path)
    if r.kind == STRING:
        ok = J.is_string(v)
    elif r.kind == BOOLEAN:
        ok = J.json_type(v) == "BOOLEAN"
    elif r.kind == OBJECT:
        ok = v.isNotNull()
    elif r.kind == ARRAY:
        ok = J.is_array(v)
    elif r.kind == NUMBER:
        ok = J.as_int(v).isNotNull()
    elif r.kind == PRESENT:
        ok = v.isNotNull()
    else:
        raise ValueError(r.kind)
    if r.label in _MAY_BE_NULL_ARRAY:
        ok = ok & (J.is_json_null(v) | J.is_array(v))
    if r.label in _HAS_ID:
        id_ = J.get(v, "$.id")
        ok = ok & (J.is_json_null(v) | J.is_json_null(id_) | J.is_string(id_))
    return F.coalesce(ok, F.lit(False))


def _with_reason(items: DataFrame, spec: tuple[Required, ...]) -> DataFrame:
    """Add ``reason``: NULL for a valid record, else 'bad: <fields>' ('bad: item' for a null record).

    Fields are listed in the order of ``spec``; a field under a failed parent
    object is not reported separately.
    """
    item = F.col("item")
    taken = RS.computed_once(items, "_fields", F.try_variant_get(item, "$", _shape(spec)))
    ok = {r.label: _field_ok(r) for r in spec}
    failed = [(r.label, ~ok[r.label] if r.parent is None else (ok[r.parent] & ~ok[r.label])) for r in spec]
    fields = F.concat_ws(",", *[F.when(f, F.lit(label)) for label, f in failed])
    null_item = item.isNull() | F.coalesce(F.is_variant_null(item), F.lit(False))
    reason = F.when(null_item, F.lit("bad: item")).when(fields != "", F.concat(F.lit("bad: "), fields))
    return taken.withColumn("reason", reason)


def _int(spec: tuple[Required, ...], label: str) -> Column:
    """INT value of a numeric required field of a valid record (truncated toward zero)."""
    return J.as_int(_field(next(r.path for r in spec if r.label == label)))


def _s(path: str) -> Column:
    return clean_text(F.try_variant_get(_field(path), "$", "string"))


def _b(path: str) -> Column:
    return F.try_variant_get(_field(path), "$", "boolean")


def _ids_of(path: str) -> Column:
    """Distinct, cleaned, non-null string ``id`` values of an array of objects, ascending."""
    arr = F.try_variant_get(_field(path), "$", "array<variant>")
    ids = F.transform(arr, lambda e: F.when(J.is_string(J.get(e, "$.id")),
                                             clean_text(F.try_variant_get(e, "$.id", "string"))))
    return F.coalesce(F.array_sort(F.array_distinct(F.array_compact(ids))), F.array().cast("array<string>"))


def _genres_of(path: str) -> Column:
    """Cleaned, distinct string genres, ascending; non-string elements are skipped."""
    arr = F.try_variant_get(_field(path), "$", "array<variant>")
    names = F.transform(arr, lambda e: F.when(J.is_string(e), clean_text(F.try_variant_get(e, "$", "string"))))
    return F.coalesce(F.array_sort(F.array_distinct(F.array_compact(names))), F.array().cast("array<string>"))


def _valid(items: DataFrame, kind: str) -> DataFrame:
    """Valid records of one kind (complete parents only), with their required fields."""
    mine = items.filter((F.col("kind") == kind) & ~F.col("incomplete"))
    return _with_reason(mine, SPECS[kind]).filter(F.col("reason").isNull())


def _place(items: DataFrame) -> list[str]:
    """Where a record stands, and from when to when if the items tell."""
    return [c for c in ("page_no", "pos", "since", "until") if c in items.columns]


# ---------------------------------------------------------------- per record kind

PLAYLIST_COLUMNS = ("id", "name", "description", "owner_id", "owner_name", "public", "followers", "total_tracks")


def playlist_records(items: DataFrame) -> DataFrame:
    """All valid playlist records, before de-duplication, with their response's fetched_at."""
    return _valid(items, "playlist").select(
        "parent_id", *_place(items), "fetched_at",
        _s("$.id").alias("id"), _s("$.name").alias("name"), _s("$.description").alias("description"),
        _s("$.owner.id").alias("owner_id"), _s("$.owner.display_name").alias("owner_name"),
        _b("$.public").alias("public"),
        _int(PLAYLIST, "followers.total").alias("followers"), _int(PLAYLIST, "tracks.total").alias("total_tracks"),
    )


def extract_playlists(items: DataFrame) -> DataFrame:
    """Typed playlists, one per id; the record from the later fetched response wins."""
    recs = playlist_records(items)
    pick = F.max_by(F.struct(*PLAYLIST_COLUMNS),
                    F.struct("fetched_at", F.col("parent_id"), "page_no", "pos")).alias("r")
    return recs.groupBy("id").agg(pick).select(*[F.col(f"r.{c}").alias(c) for c in PLAYLIST_COLUMNS])


def extract_playlist_tracks(items: DataFrame) -> DataFrame:
    """Typed track records from complete playlist pages, one per kept item."""
    v = _valid(items, "playlist_tracks")
    album_id = J.get(_field("$.track.album"), "$.id")
    return v.select(
        clean_text(F.col("parent_id")).alias("playlist_id"), *_place(items),
        _s("$.track.id").alias("id"), _s("$.track.name").alias("name"),
        F.when(J.is_string(album_id), clean_text(F.try_variant_get(album_id, "$", "string"))).otherwise("").alias("album_id"),
        instant(_s("$.added_at")).alias("added"),
        _int(PLAYLIST_TRACK, "track.duration_ms").alias("duration_ms"),
        _int(PLAYLIST_TRACK, "track.track_number").alias("track_number"),
        _b("$.track.explicit").alias("explicit"), _int(PLAYLIST_TRACK, "track.popularity").alias("popularity"),
        _ids_of("$.track.artists").alias("artist_ids"),
    )


def extract_album_tracks(items: DataFrame) -> DataFrame:
    """Typed track records from complete album pages; album id from the request, no added or popularity."""
    v = _valid(items, "album_tracks")
    return v.select(
        clean_text(F.col("parent_id")).alias("album_id"), *_place(items),
        _s("$.id").alias("id"), _s("$.name").alias("name"),
        F.lit(None).cast("timestamp").alias("added"),
        _int(ALBUM_TRACK, "duration_ms").alias("duration_ms"),
        _int(ALBUM_TRACK, "track_number").alias("track_number"),
        _b("$.explicit").alias("explicit"), F.lit(None).cast("int").alias("popularity"),
        _ids_of("$.artists").alias("artist_ids"),
    )


def extract_albums(items: DataFrame) -> DataFrame:
    """Typed album records from album batches, identified by batch position."""
    v = _valid(items, "albums")
    return v.select(
        *_place(items), _s("$.id").alias("id"), _s("$.name").alias("name"),
        _int(ALBUM, "total_tracks").alias("tracks"), _int(ALBUM, "popularity").alias("popularity"),
        _ids_of("$.artists").alias("artist_ids"),
    )


def extract_artists(items: DataFrame) -> DataFrame:
    """Typed artist records with cleaned, de-duplicated, sorted genres."""
    v = _valid(items, "artists")
    return v.select(
        *_place(items), _s("$.id").alias("id"), _s("$.name").alias("name"),
        _int(ARTIST, "popularity").alias("popularity"), _int(ARTIST, "followers.total").alias("followers"),
        _genres_of("$.genres").alias("genres"),
    )


def rejected_records(latest: DataFrame, items: DataFrame | None = None) -> DataFrame:
    """Quarantine: failed responses, items of incomplete parents and every dropped record."""
    items = items if items is not None else RS.all_items(latest)
    parts = [RS.failed_responses(latest),
             items.filter("incomplete").select("kind", "parent_id", "page_no", "pos")
             .withColumn("reason", F.lit("incomplete parent"))]
    for kind, spec in SPECS.items():
        mine = items.filter((F.col("kind") == kind) & ~F.col("incomplete"))
        bad = _with_reason(mine, spec).filter(F.col("reason").isNotNull())
        parts.append(bad.select("kind", "parent_id", "page_no", "pos", "reason"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def owned_playlist_ids(items: DataFrame, min_size: int = 5) -> DataFrame:
    """Listed playlists the listed user owns, with at least ``min_size`` declared tracks."""
    listed = RS.page_items(items).filter(F.col("kind") == "user_playlists")
    it = F.col("item")
    pid = trim_control(F.try_variant_get(it, "$.id", "string"))
    owner = trim_control(F.try_variant_get(it, "$.owner.id", "string"))
    total = F.coalesce(J.as_int(J.get(it, "$.tracks.total")), F.lit(0))
    keep = (J.is_string(J.get(it, "$.id")) & (pid != "") & J.is_string(J.get(it, "$.owner.id"))
            & (owner == F.col("parent_id")) & (total >= min_size))
    return (listed.filter(F.coalesce(keep, F.lit(False)))
            .select(F.col("parent_id").alias("user_id"), "page_no", "pos",
                    pid.alias("playlist_id"), total.alias("total")))
