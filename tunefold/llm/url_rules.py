"""URL filters: every glob rule at once over each URL, bit-parallel.

A rule is a glob over ``host/path`` in which ``*`` stands for any run of
characters but ``/``, and ``**`` for any run at all. All rules are packed into
the bits of a few machine words: one bit for every character matched so far.
A character of the URL moves every rule forward with one shift and one mask
(Shift-And), and bits before a wildcard stay set on the characters it takes.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunefold.llm.common import slices, texts

ALLOW, BLOCK = "allow", "block"


class SiteRule(NamedTuple):
    """A verdict for a host and its subdomains below a path."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def globs(self) -> tuple[str, str]:
        return f"{self.name}**", f"*.{self.name}**"


SITE_RULES = (
    SiteRule(ALLOW, "com", "/"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)

# Hosts of advertising, gambling, adult, counterfeit and spam sites, and usual paths of machine-made pages.
BLOCK_GLOBS = (
    "*casino*/**", "*free-bets*/**", "*cheap-pills*/**", "*adult*/**", "*porn*/**", "*spam*/**",
    "ads.*/**", "*.ads.*/**", "ads-*/**", "*.ads-*/**",
    "**/wp-login.php**", "**/cgi-bin/**",
)


class GlobMachine:
    """All globs as masks of 64-bit words; ``matches`` simulates them side by side."""

    def __init__(self, globs: Sequence[str]):
        parts = [re.findall(rb"\*\*|\*|[^*]", glob.encode(), re.DOTALL) for glob in globs]
        starts, ends, steps, stays = [], [], {}, []
        place = 0
        for tokens in parts:
            starts.append(place)  # this bit: nothing matched yet
            for token in tokens:
                if token[:1] == b"*":
                    stays.append((place, token == b"**"))
                else:
                    place += 1
                    steps.setdefault(token[0], []).append(place)
            ends.append(place)
            place += 1
        self.words = max(1, -(-place // 64))
        self.step = np.zeros((256, self.words), np.uint64)
        self.stay = np.zeros((256, self.words), np.uint64)
        for byte, places in steps.items():
            self.step[byte] = self._mask(places)
        self.stay[:] = self._mask([p for p, _ in stays])
        self.stay[ord("/")] = self._mask([p for p, slash in stays if slash])
        self.start = self._mask(starts)
        self.ends = np.array(ends, np.int64)

    def _mask(self, places: Sequence[int]) -> np.ndarray:
        mask = np.zeros(self.words, np.uint64)
        for p in places:
            mask[p // 64] |= np.uint64(1 << p % 64)
        return mask

    def matches(self, values: Sequence[bytes]) -> np.ndarray:
        """A row per value and a column per glob: whether the glob fits the whole value."""
        lengths = np.fromiter(map(len, values), np.int64, len(values))
        order = np.argsort(-lengths, kind="stable")
        data = np.frombuffer(b"".join(values), np.uint8)
        begins = (np.cumsum(lengths) - lengths)[order]
        lengths = lengths[order]
        state = np.tile(self.start, (len(values), 1))
        live = len(values)
        for i in range(int(lengths[0]) if live else 0):
            live = int(np.searchsorted(-lengths[:live], -i, side="left"))  # those longer than i
            byte, now = data[begins[:live] + i], state[:live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = moved & self.step[byte] | now & self.stay[byte]
        found = np.empty((len(values), len(self.ends)), bool)
        found[order] = state[:, self.ends // 64] >> (self.ends % 64).astype(np.uint64) & np.uint64(1)
        return found


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host (A to Z only) and path of a URL; both empty for null or without ``://``."""
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def judge_urls(pages: DataFrame, site_rules: Sequence[SiteRule] = SITE_RULES, block_globs: Sequence[str] = BLOCK_GLOBS) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_by`` of every row of ``pages``.

    The longest fitting site rule decides and is named in ``rule``. Where none
    fits, any fitting block glob blocks and the first is named in
    ``blocked_by``; all else, URLs that cannot be read included, is allowed.
    Repeated rows each get a row.
    """
    ranked = sorted(site_rules, key=lambda r: (-len(r.name.encode()), r.name))
    globs = [g for rule in ranked for g in rule.globs] + list(block_globs)
    machine = GlobMachine(globs)
    rules = np.array([r.name for r in ranked] + [None], object)
    verdicts = np.array([r.verdict for r in ranked] + [None], object)
    blockers = np.array([*block_globs, None], object)

    def first(found: np.ndarray) -> np.ndarray:
        """The first fitting column of each row, or the number of columns."""
        return np.column_stack([found, np.ones(len(found), bool)]).argmax(1)

    def judge(batches):
        for part in slices(batches, "path", 4096, 1 << 20):
            found = machine.matches([(h + p).encode() for h, p in zip(texts(part, "host"), texts(part, "path"))])
            split = 2 * len(ranked)
            rule, glob = first(found[:, 0:split:2] | found[:, 1:split:2]), first(found[:, split:])
            glob[rule < len(ranked)] = len(block_globs)
            verdict = np.where(rule < len(ranked), verdicts[rule], np.where(glob < len(block_globs), BLOCK, ALLOW))
            columns = [pa.array(c, pa.string()) for c in (rules[rule], verdict, blockers[glob])]
            yield pa.RecordBatch.from_arrays([*part.columns, *columns], ["page_id", "host", "path", "rule", "verdict", "blocked_by"])

    host, path = host_and_path(F.col("url"))
    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", host.alias("host"), path.alias("path")).mapInArrow(
        judge, f"page_id {kind}, host string, path string, rule string, verdict string, blocked_by string")
