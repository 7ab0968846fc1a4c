"""Pipe-delimited archive text: one folder of text parts per table.

Line format: fields in the table's column order joined by ``|``.  Strings are
cleaned (see ``clean_text``), inner line breaks become spaces and the value is
wrapped in double quotes; integers and booleans are bare; a NULL integer is
-1; timestamps are quoted UTC text ``yyyy-MM-ddTHH:mm:ssZ`` (empty quotes when
NULL).  Rendering and parsing are built-in column expressions, so both run in
the executors' code-generated stages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunefold.functions.text import clean_text, single_line, trim_control
from tunefold.session import run_concurrently

S, I, L, B, TS = T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType(), T.TimestampType()


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Archive tables in file column order.
ARCHIVE_SCHEMAS: dict[str, T.StructType] = {
    "genre": _schema(("id", L), ("name", S)),
    "album": _schema(("id", S), ("name", S), ("tracks", I), ("popularity", I)),
    "artist": _schema(("id", S), ("name", S), ("popularity", I), ("followers", I)),
    "playlist": _schema(("id", S), ("name", S), ("description", S), ("owner_id", S), ("public", B),
                        ("followers", I), ("total_tracks", I)),
    "track": _schema(("id", S), ("name", S), ("album_id", S), ("added", TS), ("duration_ms", I),
                     ("track_number", I), ("explicit", B), ("popularity", I)),
    "owner": _schema(("id", S), ("name", S)),
    "album_artists": _schema(("id", S), ("artist_id", S)),
    "album_tracks": _schema(("id", S), ("track_id", S)),
    "artist_genres": _schema(("id", S), ("genre_id", L)),
    "playlist_tracks": _schema(("id", S), ("track_id", S)),
    "track_artists": _schema(("id", S), ("artist_id", S)),
    "user_password": _schema(("id", S), ("password", S), ("is_admin", B)),
}
MAIN_TABLES = ("album", "artist", "playlist", "track")
ARCHIVE_FORMAT = "pipe-text/1"


class EmptyMainTable(ValueError):
    """A main archive table (album, artist, playlist or track) would be empty."""


def _render(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.concat(F.lit('"'), single_line(clean_text(col)), F.lit('"'))
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return F.coalesce(col, F.lit(-1)).cast("string")
    if isinstance(dtype, T.BooleanType):
        return F.coalesce(F.when(col, F.lit("true")).otherwise(F.lit("false")), F.lit(""))
    if isinstance(dtype, T.TimestampType):
        text = F.date_format(F.to_utc_timestamp(col, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
        return F.concat(F.lit('"'), F.coalesce(text, F.lit("")), F.lit('"'))
    raise TypeError(dtype)


def archive_lines(df: DataFrame, table: str) -> DataFrame:
    """(line) for the distinct rows of ``df`` rendered in ``table``'s column order."""
    schema = ARCHIVE_SCHEMAS[table]
    fields = [_render(F.col(f.name), f.dataType) for f in schema.fields]
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).distinct() \
        .select(F.concat_ws("|", *fields).alias("line"))


def check_main_tables(tables: dict[str, DataFrame]) -> None:
    """Raise ``EmptyMainTable`` when album, artist, playlist or track has no row (one small job)."""
    probes = [tables[t].limit(1).select(F.lit(t).alias("t")) for t in MAIN_TABLES]
    present = probes[0]
    for p in probes[1:]:
        present = present.unionByName(p)
    found = {r["t"] for r in present.collect()}  # at most four rows
    missing = [t for t in MAIN_TABLES if t not in found]
    if missing:
        raise EmptyMainTable(f"empty main tables: {', '.join(missing)}")


def write_archive(tables: dict[str, DataFrame], path: str) -> dict[str, str]:
    """Write each table as ``<path>/<table>.txt`` (a folder of text parts) into a new archive folder.

    Nothing is written when a main table is empty.  Existing files are never
    replaced (the write fails instead): a newer archive goes to a new folder
    and supersedes the older one.  Returns table -> folder.
    """
    check_main_tables(tables)
    out = {name: f"{path.rstrip('/')}/{name}.txt" for name in tables}

    def writer(name: str):
        return lambda: archive_lines(tables[name], name).write.mode("errorifexists").text(out[name])

    run_concurrently({name: writer(name) for name in tables})
    return out


def _unquote(field: Column) -> Column:
    """Trim outer control characters and remove one pair of surrounding double quotes."""
    t = trim_control(field)
    quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
    return F.when(quoted, t.substr(F.lit(2), F.length(t) - 2)).otherwise(t)


def _parse(field: Column, dtype: T.DataType) -> Column:
    v = _unquote(field)
    if isinstance(dtype, T.StringType):
        return v
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return v.try_cast(dtype)
    if isinstance(dtype, T.BooleanType):
        return F.when(F.lower(v) == "true", F.lit(True)).when(F.lower(v) == "false", F.lit(False))
    if isinstance(dtype, T.TimestampType):
        return F.when(v != "", v.try_cast("timestamp"))
    raise TypeError(dtype)


def read_archive(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one archive table (a file or a folder of parts) into typed rows.

    Empty lines are skipped; fields are split on ``|`` by position; a
    backslash is ordinary data.  Unknown popularity (-1) in the track table
    reads as NULL.
    """
    schema = ARCHIVE_SCHEMAS[table]
    lines = spark.read.text(path).filter(trim_control(F.col("value")) != "")
    parts = F.split(F.col("value"), r"\|", -1)
    cols = [_parse(parts.getItem(i), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    out = lines.select(*cols)
    if table == "track":
        out = out.withColumn("popularity", F.when(F.col("popularity") != -1, F.col("popularity")))
    return out
