"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word: a run of characters other than the space and the ASCII control spaces.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def whole_text(text: Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(text, F.lit(""))


def words_of(text: Column) -> Column:
    """All words of a text in order; none for a null text."""
    return F.regexp_extract_all(whole_text(text), F.lit(WORD_PATTERN), F.lit(0))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it.

    Spark may copy a column's expression into every place that reads it, also into the
    lambda of an array function, where it would run once per element.  A lambda
    variable holds the value itself.
    """
    return F.transform(F.array(value), body)[0]


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def broadcast_in_turns(packed: DataFrame, most_bytes: int) -> Iterator[Broadcast]:
    """The rows of ``packed``, all of binary columns, as Arrow tables of at most ``most_bytes`` each, or one larger row.

    ``packed`` must be a written table.  Only one turn is held at a time: finish the work
    with a broadcast table before asking for the next.
    """
    numbered = packed.select("*", F.monotonically_increasing_id().alias(free_name(packed, "_row")))
    row = numbered.columns[-1]
    sizes = numbered.select(row, sum((F.octet_length(c) for c in packed.columns), F.lit(0)).alias("size")).orderBy(row).collect()
    turns: list[list[int]] = []
    held = 0
    for number, size in sizes:
        if not turns or held + size > most_bytes:
            turns.append([number, number])
            held = 0
        turns[-1][1] = number
        held += size
    for low, high in turns:
        shared = packed.sparkSession.sparkContext.broadcast(numbered.where(F.col(row).between(low, high)).drop(row).toArrow())
        try:
            yield shared
        finally:
            shared.destroy()
