"""Archive text and warehouse storage: round trips, guards, pruning and bucketed joins."""

import os
import tempfile
import uuid

import pytest

from tunefold.functions.text import clean_text
from tunefold.sources import archive as A
from tunefold.sources.versions import Conflict, Versions


def _fresh(prefix):
    return tempfile.mkdtemp(prefix=prefix)


def test_odd_text_survives_the_archive(spark):
    # made-up values with separators, quotes, backslashes and line breaks
    df = spark.createDataFrame([("i1", ' a|b "c" \\ ', " x\ny\r\n", "o", True, None, 3)],
                               "id string, name string, description string, owner_id string, public boolean, "
                               "followers int, total_tracks int")
    lines = [r.line for r in A.archive_lines(df, "playlist").collect()]
    assert lines == ['"i1"|"a:b \'c\' \\"|"x y"|"o"|true|-1|3']
    path = os.path.join(_fresh("arch-"), "playlist.txt")
    A.archive_lines(df, "playlist").write.text(path)
    back = A.read_archive(spark, path, "playlist").collect()[0]
    assert (back.name, back.description, back.followers) == ("a:b 'c' \\", "x y", -1)


def _playlists(spark, owners: str, n: int):
    return spark.range(n).selectExpr("concat('p', id) AS id", "'Mix' AS name", "'' AS description", f"{owners} AS owner_id",
                                     "true AS public", "0 AS followers", "1 AS total_tracks")


def test_states_are_published_once(spark):
    versions = Versions(spark, _fresh("v-"))
    assert versions.number() == 0 and versions.read() == {}
    assert versions.publish({"a": "é"}) == 1 and versions.publish({"a": "b"}) == 2
    assert versions.read() == {"a": "b"} and versions.read(1) == {"a": "é"}
    with pytest.raises(Conflict):
        versions.publish({"a": "c"}, after=1)
