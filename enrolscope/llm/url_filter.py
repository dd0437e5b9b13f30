"""URL filtering with a cascade of Bloom filters.

The first filter of a cascade holds the listed keys.  The second holds the other keys that
the first lets through by mistake, the third the listed keys that the second lets through,
and so on until no mistake is left.  As the cascade is built against every key of the
corpus, it answers exactly for all of them, at a few bits per listed key, and tasks need
no join to look a key up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrolscope.llm.common import free_name, whole_text
from enrolscope.llm.texthash import scrambled
from enrolscope.session import TableSpool


@dataclass(frozen=True)
class UrlRule:
    """``allow`` or ``block`` for a host with its subdomains, and paths that start like the rule's."""

    verdict: str
    site: str

    def fits(self, host: Column, path: Column) -> Column:
        name, _, start = self.site.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)


@dataclass(frozen=True)
class CascadeSizes:
    """``shard_keys`` corpus keys share a cascade; tasks hold at most ``task_bytes`` of filters."""

    shard_keys: int = 500_000
    task_bytes: int = 64_000_000


def url_host(url: Column) -> Column:
    """The part from the first ``://`` to the path, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(whole_text(url), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to a query or fragment; else empty."""
    return F.regexp_extract(whole_text(url), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(rules: list[UrlRule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct ``verdict, site``; null if none does."""
    ordered = sorted(rules, key=lambda r: (-len(r.site), r.site))
    fits = [F.when(r.fits(host, path), F.struct(F.lit(r.verdict).alias("verdict"), F.lit(r.site).alias("site")))
            for r in ordered]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<verdict: string, site: string>")


def _bits(first: np.ndarray, second: np.ndarray, level: int, probe: int, size: np.ndarray) -> np.ndarray:
    """The bit that a key sets in a filter of ``size`` bits, for one of its probes."""
    salt = np.uint64((level * 64 + probe) * 2 + 1)
    return (scrambled(first ^ (second * salt)) % size.astype(np.uint64)).astype(np.int64)


def _build(cell: pa.Table) -> pa.Table:
    """The cascade of one shard: a row for each level."""
    first, second = (cell[c].to_numpy().view(np.uint64) for c in ("first", "second"))
    listed = cell["listed"].to_numpy()
    inside, outside = np.flatnonzero(listed), np.flatnonzero(~listed)
    levels = []
    while len(inside):
        # The first level halves the work of the rest; later ones pass half of the others.
        share = min(0.5, 0.7 * len(inside) / max(len(outside), 1)) if not levels else 0.5
        probes = max(1, round(-np.log2(share)))
        size = np.array([int(len(inside) * probes / np.log(2)) + 8])
        bits = np.zeros(size[0], np.uint8)
        passed = np.ones(len(outside), bool)
        for p in range(probes):
            bits[_bits(first[inside], second[inside], len(levels), p, size)] = 1
        for p in range(probes):
            passed &= bits[_bits(first[outside], second[outside], len(levels), p, size)] == 1
        levels.append((probes, int(size[0]), np.packbits(bits).tobytes()))
        inside, outside = outside[passed], inside
    shard = cell["shard"][0].as_py()
    return pa.table({"shard": pa.array([shard] * len(levels), pa.int64()), "level": pa.array(range(len(levels)), pa.int64()),
                     "probes": pa.array([x[0] for x in levels], pa.int64()), "size": pa.array([x[1] for x in levels], pa.int64()),
                     "bits": pa.array([x[2] for x in levels], pa.binary())})


def _lookup(filters: list, low: int, high: int):
    """A function of batches that adds whether each key is listed, for shards from ``low`` to below ``high``."""
    depth = max((r.level for r in filters), default=-1) + 1
    probes, sizes, starts = (np.zeros((depth, high - low), np.int64) for _ in range(3))
    at = 0
    for r in filters:
        place = r.level, r.shard - low
        probes[place], sizes[place], starts[place] = r.probes, r.size, at
        at += len(r.bits) * 8
    packed = np.frombuffer(b"".join(bytes(r.bits) for r in filters), np.uint8)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *rest, shard, first, second = batch.columns
            shard = shard.to_numpy(zero_copy_only=False) - low
            first, second = (c.to_numpy(zero_copy_only=False).view(np.uint64) for c in (first, second))
            listed = np.zeros(len(batch), bool)
            left = np.arange(len(batch))
            for level in range(depth):
                left = left[probes[level, shard[left]] > 0]
                for p in range(int(probes[level].max())):
                    s = shard[left]
                    used = p < probes[level, s]
                    bit = _bits(first[left], second[left], level, p, np.maximum(sizes[level, s], 1)) + starts[level, s]
                    found = packed[np.where(used, bit >> 3, 0)] >> (7 - (bit & 7)) & 1 == 1
                    left = left[found | ~used]
                # A key is listed if it passes an odd number of levels.
                listed[left] = level % 2 == 0
            yield pa.RecordBatch.from_arrays([*rest, pa.array(listed)], [*batch.schema.names[:-3], "listed"])

    return look_up


def _hashes(key: list[str]) -> list[Column]:
    """Two 64-bit hashes of a key; a null part is a value of its own."""
    parts = [x for c in key for x in (F.isnull(c), F.col(c))]
    return [F.xxhash64(F.lit(seed), *parts) for seed in (0, 1)]


def flag_listed(rows: DataFrame, key: list[str], listed: DataFrame, sizes: CascadeSizes = CascadeSizes()) -> DataFrame:
    """``rows`` with a boolean column ``listed``: whether the row's key is in the table ``listed``.

    ``key`` names the columns of a key in both tables.  The cascade is built from the
    distinct keys of both, so it answers exactly for every row.  Filters beyond
    ``task_bytes`` are used in turns.  The rows are then written once, dealt by turn, and
    each turn is finished before the filters of the next are fetched, so the driver and
    the tasks hold those of one turn only.  A column ``listed`` of ``rows`` is replaced.
    """
    spool = TableSpool(rows.sparkSession, "url-filter")
    first, second = _hashes(key)
    sides = [df.select(first.alias("first"), second.alias("second"), F.lit(on).alias("listed")) for df, on in ((rows, False), (listed, True))]
    keys = spool.save(sides[0].unionByName(sides[1]).groupBy("first", "second").agg(F.max("listed").alias("listed")), "keys")
    shards = -(-keys.count() // sizes.shard_keys) or 1
    shard = F.pmod(F.col("first"), F.lit(shards))
    cascades = spool.save(keys.withColumn("shard", shard).groupBy("shard").applyInArrow(
        _build, "shard long, level long, probes long, size long, bits binary"), "cascades")
    volume = cascades.agg(F.coalesce(F.sum(F.octet_length("bits")), F.lit(0))).first()[0]
    step = -(-shards // (-(-volume // sizes.task_bytes) or 1))
    plain = rows.drop("listed")
    schema = plain.withColumn("listed", F.lit(True)).schema
    in_shard = F.pmod(first, F.lit(shards))

    def look_up(part: DataFrame, low: int) -> DataFrame:
        high = min(low + step, shards)
        filters = cascades.where(F.col("shard").between(low, high - 1)).collect()
        hashed = part.select(*plain.columns, in_shard.alias("shard of key"), first.alias("first hash"), second.alias("second hash"))
        return hashed.mapInArrow(_lookup(filters, low, high), schema)

    if step >= shards:
        return look_up(plain, 0)
    turn = free_name(plain, "turn")
    dealt = spool.save(plain.withColumn(turn, F.floor(in_shard / step)), "rows", partition_by=turn)
    done = [spool.save(look_up(dealt.where(F.col(turn) == low // step), low), "flagged") for low in range(0, shards, step)]
    return reduce(DataFrame.unionByName, done)


def judge_urls(pages: DataFrame, rules: list[UrlRule], blocked: DataFrame | None = None,
               sizes: CascadeSizes = CascadeSizes()) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (``page_id, url``).

    ``blocked`` lists further keys to block, as ``host, path``.  Block rules put the
    corpus keys that they decide on the same list, and the cascade blocks what is
    listed.  A page that an allow rule decides is taken even if its key is listed.
    ``rule`` is the longest rule that fits.  A null url, or one without ``://``, has an
    empty host and path.  Repeated rows are judged alike.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = parts.withColumn("decided", longest_rule(rules, F.col("host"), F.col("path")))
    rows = ruled.select("page_id", "host", "path", F.col("decided.site").alias("rule"), F.col("decided.verdict").alias("ruled"))
    listed = rows.where(F.col("ruled") == "block").select("host", "path")
    flagged = flag_listed(rows, ["host", "path"], listed if blocked is None else listed.unionByName(blocked.select("host", "path")), sizes)
    allowed = F.coalesce(F.col("ruled") == "allow", F.lit(False)) | ~F.col("listed")
    return flagged.select("page_id", "host", "path", "rule", F.when(allowed, "allow").otherwise("block").alias("verdict"))
