"""The collection job: landed responses in; archive tables, manifest and quarantine out.

The job runs in stages, and each stage writes its result to the shared folder
before the next one reads it:

1. ``latest``    - one current copy of every response;
2. ``items``     - every item of every good page or batch, flattened once;
3. ``records``   - every typed record, and the quarantine of rejected ones;
4. ``catalogue`` - the fixed-depth catalogue, as the twelve archive tables;
5. ``archive``   - archive text files, quarantine and, last, the manifest, in a staging folder;
6. publish       - the staging folder is renamed to the archive's final path.

Writing each stage cuts the lineage (a lost executor recomputes from the last
written stage, not from the raw responses) and is the saved progress of a
restart.  Every write goes to a new attempt folder; a stage output is used
only from an attempt that carries Spark's ``_SUCCESS`` marker, so a write cut
short is ignored (nothing is ever deleted) and no row is read twice.  A
reader sees the archive only after the final rename, and an archive folder
without its manifest is never complete.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefold.operators import curate as C
from tunefold.operators import extract as X
from tunefold.operators import responses as RS
from tunefold.plans import catalogue as K
from tunefold.sources import archive as A
from tunefold.session import read_copy, run_concurrently, write_copy
from tunefold.sources.tables import SCHEMAS

TABLE_NAMES = tuple(A.ARCHIVE_SCHEMAS)


def layout_digest() -> str:
    """MD5 of the archive table layouts; changes whenever a layout changes."""
    text = ";".join(f"{t}:" + ",".join(f"{f.name} {f.dataType.simpleString()}" for f in s.fields)
                    for t, s in A.ARCHIVE_SCHEMAS.items())
    return hashlib.md5(text.encode("utf-8")).hexdigest()


FORMAT_VERSION = f"{A.ARCHIVE_FORMAT};layout-md5={layout_digest()}"


def manifest_frame(catalogue: dict[str, DataFrame], responses: DataFrame, per_user: int, min_size: int,
                   max_size: int) -> DataFrame:
    """One-row manifest: catalogue counts, requests, crawled users and the selection limits."""
    counts = [catalogue[t].agg(F.count(F.lit(1)).alias(alias))
              for t, alias in (("playlist", "playlists"), ("album", "albums"), ("artist", "artists"),
                               ("track", "tracks"), ("genre", "genres"))]
    requests = responses.agg(F.count(F.lit(1)).alias("requests"))
    users = (responses.filter((F.col("kind") == "user_playlists") & F.col("parent_id").isNotNull())
             .select("parent_id").distinct()
             .agg(F.array_join(F.array_sort(F.collect_list("parent_id")), ",").alias("users")))
    out = counts[0]
    for part in (*counts[1:], requests, users):
        out = out.crossJoin(part)  # one-row aggregates
    return out.select(
        *[F.col(c).cast("long") for c in ("playlists", "albums", "artists", "tracks", "genres", "requests")],
        F.coalesce(F.col("users"), F.lit("")).alias("users"),
        F.lit(per_user).cast("int").alias("per_user"), F.lit(min_size).cast("int").alias("min_size"),
        F.lit(max_size).cast("int").alias("max_size"), F.lit(FORMAT_VERSION).alias("format_version"),
        F.current_timestamp().alias("created_at"))


class _Store:
    """Stage folders under one work folder, with ``_SUCCESS``-based completion checks."""

    def __init__(self, spark: SparkSession, work: str):
        self.spark = spark
        self.work = work.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.work).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, *parts: str) -> str:
        return "/".join([self.work, *parts])

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def done(self, path: str) -> bool:
        return self.exists(f"{path}/_SUCCESS")

    def completed(self, path: str) -> str | None:
        """A complete attempt folder under ``path``, if any."""
        base = self._Path(path)
        if not self._fs.exists(base):
            return None
        for st in sorted(self._fs.listStatus(base), key=lambda st: st.getPath().getName()):
            name = st.getPath().getName()
            if name.startswith("attempt-") and self.done(st.getPath().toString()):
                return st.getPath().toString()
        return None

    def new_attempt(self, path: str) -> str:
        return f"{path}/attempt-{uuid.uuid4().hex[:12]}"

    def parquet(self, df: DataFrame, *parts: str, by: tuple[str, ...] = ()) -> DataFrame:
        p = self.path(*parts)
        attempt = self.completed(p)
        return write_copy(df, self.new_attempt(p), by) if attempt is None else read_copy(df, attempt)

    def parquet_many(self, frames: dict[str, DataFrame], *parts: str) -> dict[str, DataFrame]:
        """Write independent frames as concurrent Spark jobs; each job still runs distributed.

        The stage's small tables would otherwise run one after the other,
        leaving most executors idle between them.
        """
        return run_concurrently({name: (lambda df=df, name=name: self.parquet(df, *parts, name))
                                 for name, df in frames.items()})

    def rename(self, src: str, dst: str) -> None:
        dst_path = self._Path(dst)
        self._fs.mkdirs(dst_path.getParent())
        if not self._fs.rename(self._Path(src), dst_path):
            raise OSError(f"could not publish {src} as {dst}")


def stage_catalogue(spark: SparkSession, responses: DataFrame, work: str, per_user: int = C.DEFAULT_PER_USER,
                    min_size: int = C.DEFAULT_MIN_SIZE, max_size: int = C.DEFAULT_MAX_SIZE) -> dict[str, DataFrame]:
    """Stages 1-3 under ``work``: returns the twelve catalogue tables as written.

    Each stage is reused when a previous attempt completed it.  Raises
    ``EmptyMainTable`` (before anything of the archive is written) when
    album, artist, playlist or track would be empty.
    """
    store = _Store(spark, work)
    latest = store.parquet(RS.latest_responses(responses), "stage", "latest")
    items = store.parquet(RS.all_items(latest), "stage", "items", by=RS.ITEM_FOLDERS)
    rec = K.extract_records(items, min_size)
    frames = {**rec.frames(), "quarantine": X.rejected_records(latest, items)}
    saved = store.parquet_many(frames, "stage", "records")
    saved.pop("quarantine")
    tables = K.build_catalogue_from(K.ExtractedRecords(**saved), per_user, min_size, max_size).tables()
    A.check_main_tables(tables)  # fail before any archive file is written
    return store.parquet_many(tables, "stage", "catalogue")


def run_collection(spark: SparkSession, responses: DataFrame, work: str, per_user: int = C.DEFAULT_PER_USER,
                   min_size: int = C.DEFAULT_MIN_SIZE, max_size: int = C.DEFAULT_MAX_SIZE) -> str:
    """Run (or resume) the staged collection under ``work``; return the published archive folder.

    ``work`` must be the same folder on every attempt of one collection.
    """
    store = _Store(spark, work)
    final = store.path("archive")
    if store.exists(f"{final}/manifest/_SUCCESS"):
        return final  # a finished run: nothing to do

    stored = stage_catalogue(spark, responses, work, per_user, min_size, max_size)
    # the archive text is cheap to render from the stored catalogue: each attempt starts afresh
    staging = store.new_attempt(store.path("stage", "archive"))

    def write_text(name: str) -> None:
        A.archive_lines(stored[name], name).write.mode("errorifexists").text(f"{staging}/music_data/{name}.txt")

    run_concurrently({name: (lambda name=name: write_text(name)) for name in TABLE_NAMES})
    quarantine = store.completed(store.path("stage", "records", "quarantine"))
    spark.read.parquet(quarantine).write.mode("errorifexists").parquet(f"{staging}/quarantine")
    manifest_frame(stored, responses, per_user, min_size, max_size).write.mode("errorifexists").json(
        f"{staging}/manifest")
    store.rename(staging, final)
    return final


def archive_row_counts(spark: SparkSession, archive: str) -> DataFrame:
    """(table_name, rows) of a published archive, counted from its files."""
    out = None
    for name in TABLE_NAMES:
        part = (spark.read.text(f"{archive}/music_data/{name}.txt")
                .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows"))
        out = part if out is None else out.unionByName(part)
    return out


MANIFEST_SCHEMA = ("playlists LONG, albums LONG, artists LONG, tracks LONG, genres LONG, requests LONG, "
                   "users STRING, per_user INT, min_size INT, max_size INT, format_version STRING, "
                   "created_at TIMESTAMP")


def read_manifest(spark: SparkSession, archive: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{archive}/manifest")


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Landed responses with their explicit schema."""
    return spark.read.schema(SCHEMAS["api_responses"]).parquet(path)
