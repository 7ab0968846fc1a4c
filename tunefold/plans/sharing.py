"""A copy of the archive to give away, in which listeners cannot be told by id, name or account."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunefold.functions.text import trim_control
from tunefold.plans.storage import archive_tables
from tunefold.session import written
from tunefold.sources import archive as A
from tunefold.sources.tables import CATALOGUE_TABLES, Catalogue


def pseudonym(column: str, secret: str) -> Column:
    """Stands for an id in the copy: the same for the same id, and not to be found without ``secret``. Null stays null."""
    return F.sha2(F.concat(F.lit(f"{secret}:"), F.col(column)), 256)


def _plain(name: Column) -> Column:
    """A name without outer blanks, in which A to Z count as a to z."""
    return F.translate(trim_control(name), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _without_owner_names(playlists: DataFrame, owners: DataFrame) -> DataFrame:
    """Empty the names of playlists that are called like their owner."""
    # Joined on owner and name together, so an owner of very many playlists is no hot key.
    called = owners.select(F.col("id").alias("owner_id"), _plain(F.col("name")).alias("_plain")).where("_plain is not null").distinct()
    marked = playlists.withColumn("_plain", _plain(F.col("name"))).join(called.withColumn("_called", F.lit(True)), ["owner_id", "_plain"], "left")
    tells = F.coalesce(F.col("_called"), F.lit(False)) | F.coalesce(F.col("_plain") == _plain(F.col("owner_id")), F.lit(False))
    return marked.withColumn("name", F.when(tells, F.lit("")).otherwise(F.col("name"))).select(*playlists.columns)


def shareable_catalogue(cat: Catalogue, secret: str) -> Catalogue:
    """The ten tables with other ids for playlists and owners, in every column that holds one.

    Owners are named by their new id, descriptions are empty, and so are the
    names of playlists that are called like their owner. All else stays, so
    reports give the same figures. Whoever knows ``secret`` can tell whether an
    id they know is in the copy; choose one that cannot be guessed.
    """
    tables = {name: getattr(cat, name) for name in CATALOGUE_TABLES}
    owner = cat.owners.select(pseudonym("id", secret).alias("id")).distinct()
    tables["owners"] = owner.select("id", F.col("id").alias("name"))
    tables["playlist_tracks"] = cat.playlist_tracks.withColumn("id", pseudonym("id", secret))
    named = _without_owner_names(cat.playlists, cat.owners)
    tables["playlists"] = written(named.withColumns({"id": pseudonym("id", secret), "owner_id": pseudonym("owner_id", secret), "description": F.lit("")}), "shared-playlists")
    return Catalogue(cat.spark, "", tables)


def shareable_archive(cat: Catalogue, secret: str, folder: str) -> Catalogue:
    """Write the copy as archive text below ``folder`` and return its tables."""
    copy = shareable_catalogue(cat, secret)
    A.write_archive(archive_tables(copy), folder)
    return copy
