"""How the vocabulary of each source differs from the other sources of its language.

1. One pass over the texts counts exactly in how many documents of a language each term
   occurs.  Terms in too few documents are dropped.
2. The kept terms of a language are cut into parts, and each part gets a minimal perfect
   hash: a slot for every term, next to the term itself.
3. The hashes are broadcast, as many at a time as a task may hold, and a second pass over
   the texts counts into dense arrays, one per source.  Whatever is not a stored term is
   passed over.
4. Smoothed shares of the terms, in whole billionths, then give the distance of every two
   sources, and the terms that a source uses more than its language does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrolscope.llm.common import whole_text
from enrolscope.llm.perfect_hash import PerfectHash, distinct, text_pieces
from enrolscope.llm.texthash import text_bytes
from enrolscope.session import TableSpool


@dataclass(frozen=True)
class AuditRules:
    """Terms count from ``min_docs`` documents of a language; ``extra`` occurrences are added to each.

    ``top_terms`` is the length of a source's list of terms.  The other numbers bound
    memory: terms per perfect hash, bytes of hashes that a task holds, counters that a task
    holds before it hands them on, and cells of a table of sources by terms.
    """

    min_docs: int = 30
    extra: int = 5
    top_terms: int = 50
    part_terms: int = 100_000
    task_bytes: int = 64_000_000
    task_counters: int = 8_000_000
    compared_cells: int = 4_000_000


#: Shares are counted in billionths.
WHOLE = 1_000_000_000
_PIECE = 2_000_000


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, term, key1, key2, docs`` from ``lang, text``: documents with the term, summed within a piece."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        langs = batch.column(0).dictionary_encode()
        lang = langs.indices.to_numpy().astype(np.int64)
        before = -1, np.zeros(0, np.uint64)
        for first_text, last_text, terms in text_pieces(data, offsets, _PIECE):
            if not len(terms):
                continue
            first, number = distinct(terms.keys)
            text = np.repeat(np.arange(first_text, last_text + 1), np.diff(terms.bounds))
            text, number = np.divmod(pc.unique(pa.array(text * len(first) + number)).to_numpy(), len(first))
            names = terms.keys[0][first]
            # What a text that began in the last piece already had there counts no more.
            new = (text != before[0]) | ~np.isin(names[number], before[1])
            own = names[number[text == last_text]]
            before = last_text, np.union1d(before[1], own) if last_text == before[0] else own
            docs = np.bincount(lang[text[new]] * len(first) + number[new])
            pairs = np.flatnonzero(docs)
            at, docs = first[pairs % len(first)], docs[pairs]
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(pairs // len(first))), terms.strings().take(pa.array(at)).cast(pa.string()),
                 *[pa.array(k[at].view(np.int64)) for k in terms.keys], pa.array(docs)], ["lang", "term", "key1", "key2", "docs"])


def _build_hash(part: pa.Table) -> pa.Table:
    part = part.combine_chunks()
    keys = tuple(part[c].to_numpy().view(np.uint64) for c in ("key1", "key2"))
    sizes, bits, terms = PerfectHash.build(keys, part["term"].combine_chunks())
    terms = terms.combine_chunks() if isinstance(terms, pa.ChunkedArray) else terms
    return pa.table({"lang": part["lang"][:1], "part": part["part"][:1], "parts": part["parts"][:1],
                     "sizes": pa.array([sizes], pa.list_(pa.int64())), "bits": pa.array([bits], pa.binary()),
                     "terms": pa.ListArray.from_arrays([0, len(terms)], terms.cast(pa.string()))})


def _count_terms(shared, most_counters: int):
    """A function of batches ``lang, source, text`` that counts the terms of the broadcast hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes: dict[str, list[tuple[int, int, PerfectHash]]] = {}
        for row in range(shared.value.num_rows):
            lang, part, parts, sizes, bits = (shared.value[c][row].as_py() for c in ("lang", "part", "parts", "sizes", "bits"))
            hashes.setdefault(lang, []).append((part, parts, PerfectHash(np.array(sizes), bits, shared.value["terms"][row].values)))
        counters: dict[tuple[str, str, int], np.ndarray] = {}

        def hand_on() -> Iterator[pa.RecordBatch]:
            for (lang, source, part), slots in counters.items():
                used = np.flatnonzero(slots)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(used), pa.string()), pa.array([source] * len(used), pa.string()),
                     pa.array(np.full(len(used), part)), pa.array(used), pa.array(slots[used])], ["lang", "source", "part", "slot", "n"])
            counters.clear()

        held = 0
        for batch in batches:
            data, offsets = text_bytes(batch.column(2))
            langs, sources = (c.dictionary_encode() for c in batch.columns[:2])
            group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
            for first, last, terms in text_pieces(data, offsets, _PIECE):
                examples, number = distinct(terms.keys)
                names, keys = terms.strings().take(pa.array(examples)), [k[examples] for k in terms.keys]
                owner = np.repeat(group[first: last + 1], np.diff(terms.bounds))
                order = np.argsort(owner, kind="stable")
                owners, starts = np.unique(owner[order], return_index=True)
                for own, members in zip(owners, np.split(number[order], starts[1:])):
                    lang, source = langs.dictionary[own // len(sources.dictionary)].as_py(), sources.dictionary[own % len(sources.dictionary)].as_py()
                    times = np.bincount(members, minlength=len(examples))
                    for part, parts, perfect in hashes.get(lang, []):
                        mine = np.flatnonzero((times > 0) & ((keys[0] >> np.uint64(1)) % np.uint64(parts) == part))
                        slots = perfect.slots((keys[0][mine], keys[1][mine]), names.take(pa.array(mine)))
                        if (lang, source, part) not in counters:
                            if held + len(perfect.terms) > most_counters:
                                yield from hand_on()
                                held = 0
                            counters[lang, source, part] = np.zeros(len(perfect.terms), np.int64)
                            held += len(perfect.terms)
                        # Distinct terms have slots of their own.
                        counters[lang, source, part][slots[slots >= 0]] += times[mine[slots >= 0]]
        yield from hand_on()

    return count


def _recount(docs: DataFrame, hashes: DataFrame, rules: AuditRules, spool: TableSpool) -> DataFrame:
    """``lang, source, part, slot, n`` for every term that occurs in a source."""
    size = F.aggregate("terms", F.lit(0).cast("long"), lambda total, t: total + F.octet_length(t) + 32)
    sizes = hashes.select("lang", "part", size.alias("size")).orderBy("lang", "part").collect()
    turns: list[list[tuple[str, int]]] = [[]]
    held = 0
    for row in sizes:
        if held and held + row.size > rules.task_bytes:
            turns.append([])
            held = 0
        turns[-1].append((row.lang, row.part))
        held += row.size
    counts = None
    for turn in turns:
        chosen = docs.sparkSession.createDataFrame(turn, "lang string, part long")
        shared = docs.sparkSession.sparkContext.broadcast(hashes.join(F.broadcast(chosen), ["lang", "part"]).toArrow())
        found = docs.mapInArrow(_count_terms(shared, rules.task_counters), "lang string, source string, part long, slot long, n long")
        found = spool.save(found.groupBy("lang", "source", "part", "slot").agg(F.sum("n").alias("n")), "counts")
        shared.destroy()
        counts = found if counts is None else counts.unionByName(found)
    return counts


def _share(n: Column, total: Column, terms: Column, extra: int) -> Column:
    """One more than the smoothed share in whole billionths, in exact arithmetic."""
    return F.call_function("div", F.lit(WHOLE).cast("decimal(10,0)") * (n + extra).cast("decimal(20,0)"),
                           (total + terms * extra).cast("decimal(20,0)")) + 1


def _compare_sources(block: pa.Table) -> pa.Table:
    """Distances of all pairs of sources over one block of terms."""
    block = block.combine_chunks()
    slot, share = block["slot"].to_numpy(), block["share"].to_numpy()
    header = np.flatnonzero(slot < 0)
    names = block["source"].combine_chunks().take(pa.array(header))
    row = pc.index_in(block["source"], value_set=names).to_numpy()
    width = block["width"].to_numpy()[header[0]]
    table = np.zeros((len(header), width), np.int64)
    table[row[header]] = share[header][:, None]
    table[row[slot >= 0], slot[slot >= 0]] = share[slot >= 0]
    a, b = np.triu_indices(len(header), 1)
    value = [np.abs(table[i + 1:] - table[i]).sum(1) for i in range(len(header))]
    return pa.table({"lang": pa.repeat(block["lang"][0], len(a)), "a": names.take(pa.array(a)), "b": names.take(pa.array(b)),
                     "value": pa.array(np.concatenate(value).astype(np.int64))})


def audit_sources(docs: DataFrame, rules: AuditRules = AuditRules()) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every language and source of ``docs``.

    Part ``pair`` lists the other sources of the language by the distance of their term
    shares, part ``term`` the terms that the source uses most above its language.  The
    highest value has rank 1, ties go to the lesser item.

    * Null texts, languages and sources count as empty ones.
    * A source without any kept term still has a distance to the others, as every count
      is raised by ``extra``; in a language without kept terms all distances are 0.
    * Repeated rows count as documents of their own.
    """
    spool = TableSpool(docs.sparkSession, "source-audit")
    texts = docs.select(*[whole_text(F.col(c)).alias(c) for c in ("lang", "source", "text")])
    found = texts.select("lang", "text").mapInArrow(_count_documents, "lang string, term string, key1 long, key2 long, docs long")
    kept = spool.save(found.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.first("key1").alias("key1"), F.first("key2").alias("key2")).where(
        F.col("docs") >= rules.min_docs), "kept")
    sizes = kept.groupBy("lang").agg(F.count("*").alias("terms")).withColumn("parts", F.ceil(F.col("terms") / rules.part_terms))
    parted = kept.join(sizes, "lang").withColumn("part", F.shiftrightunsigned("key1", 1) % F.col("parts"))
    hashes = spool.save(parted.groupBy("lang", "part").applyInArrow(
        _build_hash, "lang string, part long, parts long, sizes array<long>, bits binary, terms array<string>"), "hashes")
    counts = _recount(texts, hashes, rules, spool)

    groups = texts.select("lang", "source").distinct()
    groups = groups.join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
    groups = spool.save(groups.join(sizes.select("lang", "terms"), "lang", "left").fillna(0, ["total", "terms"]), "groups")
    shares = spool.save(counts.join(groups, ["lang", "source"]).select(
        "lang", "source", "part", "slot", "n", _share(F.col("n"), F.col("total"), F.col("terms"), rules.extra).alias("share")), "shares")

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    pairs = _distances(groups, hashes, shares, rules)
    pairs = pairs.withColumns({"part": F.lit("pair"), "rank": F.row_number().over(ranked)}).select(*columns)

    totals = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.max("terms").alias("terms"))
    usual = counts.groupBy("lang", "part", "slot").agg(F.sum("n").alias("n")).join(totals, "lang").select(
        "lang", "part", "slot", _share(F.col("n"), F.col("total"), F.col("terms"), rules.extra).alias("usual"))
    names = hashes.select("lang", "part", F.posexplode("terms").alias("slot", "item")).withColumn("slot", F.col("slot").cast("long"))
    high = shares.join(usual, ["lang", "part", "slot"]).where("share > usual").join(names, ["lang", "part", "slot"])
    high = high.select("lang", "source", "item", (F.col("share") - F.col("usual")).alias("value"))
    high = high.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= rules.top_terms)
    return pairs.unionByName(high.withColumn("part", F.lit("term")).select(*columns))


def _distances(groups: DataFrame, hashes: DataFrame, shares: DataFrame, rules: AuditRules) -> DataFrame:
    """``lang, source, item, value`` for every two sources of a language.

    The terms of a part are compared in blocks, narrower where a language has more sources,
    so that a table of sources by terms has at most ``compared_cells``.
    """
    widths = groups.groupBy("lang").agg(F.greatest(F.lit(1), F.floor(F.lit(rules.compared_cells) / F.count("*"))).alias("step"))
    parts = hashes.select("lang", "part", F.size("terms").cast("long").alias("held"))
    parts = widths.join(parts, "lang", "left").fillna(0, ["part", "held"])
    blocks = parts.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(
        F.lit(0), F.ceil(F.col("held") / F.col("step")) - 1))))
    blocks = blocks.withColumn("width", F.least("step", F.col("held") - F.col("block") * F.col("step")))
    # Every source stands in every block, with the share of a term that it lacks.
    absent = F.when(F.col("terms") > 0, _share(F.lit(0).cast("long"), F.col("total"), F.greatest("terms", F.lit(1)), rules.extra)).otherwise(0)
    headers = blocks.join(groups, "lang").select("lang", "part", "block", "width", "source", F.lit(-1).cast("long").alias("slot"),
                                                 absent.alias("share"))
    placed = shares.join(widths, "lang").select(
        "lang", "part", F.floor(F.col("slot") / F.col("step")).alias("block"), F.lit(0).cast("long").alias("width"), "source",
        (F.col("slot") % F.col("step")).alias("slot"), "share")
    compared = headers.unionByName(placed).groupBy("lang", "part", "block").applyInArrow(
        _compare_sources, "lang string, a string, b string, value long")
    sides = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                              F.struct(F.col("b").alias("source"), F.col("a").alias("item")))).alias("s")
    # The order of the two names can differ between blocks.
    return compared.select("lang", sides, "value").groupBy("lang", "s.source", "s.item").agg(F.sum("value").alias("value"))
