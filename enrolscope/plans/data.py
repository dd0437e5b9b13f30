"""Wiring from input locations to prepared facts and the shared rollup.

``ServiceData`` builds lazy DataFrames only; nothing runs until an analysis is
acted on, except the size check of the pincode dimension before it is
broadcast.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrolscope.operators import capacity, directory, prepare, rollup
from enrolscope.operators.joins import MAX_BROADCAST_ROWS, bounded_broadcast
from enrolscope.sources import extracts
from enrolscope.session import work_dir
from enrolscope.sources.extracts import FACTS, ServiceInputs


class ServiceData:
    """Prepared inputs of the service analytics for one set of input locations."""

    def __init__(self, spark: SparkSession, inputs: ServiceInputs | str,
                 max_broadcast_rows: int = MAX_BROADCAST_ROWS):
        self.spark = spark
        self.inputs = ServiceInputs.in_folder(inputs) if isinstance(inputs, str) else inputs
        self.max_broadcast_rows = max_broadcast_rows
        self._prepared: dict[str, DataFrame] = {}
        self._rollups: dict[tuple[str, ...], DataFrame] = {}

    def raw(self, fact: str) -> DataFrame:
        return extracts.read_fact_extract(self.spark, self.inputs, fact)

    def raw_facts(self) -> dict[str, DataFrame]:
        return {fact: self.raw(fact) for fact in FACTS}

    @cached_property
    def area_map(self) -> DataFrame:
        return prepare.pincode_area_map(extracts.read_urban_directory(self.spark, self.inputs),
                                        extracts.read_rural_directory(self.spark, self.inputs))

    @cached_property
    def area_dimension(self) -> DataFrame:
        """The area map materialized once for this run, marked for broadcast if small enough.

        All three facts join it; computing it once (a checkpoint in the shared work
        folder) and checking its size once serves every join.
        """
        work_dir(self.spark)
        return bounded_broadcast(self.area_map.checkpoint(eager=True), self.max_broadcast_rows)

    def prepared(self, fact: str) -> DataFrame:
        if fact not in self._prepared:
            self._prepared[fact] = prepare.prepare_facts(self.raw(fact), self.area_dimension, fact, None)
        return self._prepared[fact]

    def use_prepared(self, prepared: dict[str, DataFrame]) -> "ServiceData":
        """Use already prepared (for example written and re-read) facts from now on."""
        self._prepared.update(prepared)
        return self

    def use_rollup(self, table: DataFrame) -> "ServiceData":
        """Use an already written rollup of all facts from now on."""
        self._rollups = {tuple(sorted(FACTS)): table}
        return self

    def rollup(self, *facts: str) -> DataFrame:
        """District-month rollup of ``facts`` (all three by default), computed once.

        The rollup is the only step that reads the facts, and analyses use it several
        times in one plan (a threshold subquery, distinct counts, a ranking).  Each use
        prunes different columns, so Spark would not share one computation between
        them; the rollup is therefore checkpointed to the shared work folder (one pass
        over the facts) and every analysis reads that small table.  Once there is a rollup
        of all facts, those of some are taken from it.
        """
        chosen = tuple(sorted(facts or tuple(FACTS)))
        whole = self._rollups.get(tuple(sorted(FACTS)))
        if chosen not in self._rollups and whole is not None:
            self._rollups[chosen] = whole.where(F.col("fact").isin(*chosen))
        if chosen not in self._rollups:
            work_dir(self.spark)
            table = rollup.district_month_rollup({f: self.prepared(f) for f in chosen})
            self._rollups[chosen] = table.checkpoint(eager=True)
        return self._rollups[chosen]

    def lazy_rollup(self, *facts: str) -> DataFrame:
        """The rollup as a plan over the facts, without materializing it."""
        chosen = facts or tuple(FACTS)
        return rollup.district_month_rollup({f: self.prepared(f) for f in chosen})

    @cached_property
    def zones(self) -> DataFrame:
        return prepare.prepare_centre_zones(extracts.read_centre_zones(self.spark, self.inputs))

    @cached_property
    def state_zones(self) -> DataFrame:
        """Published centre counts of every state that has a list."""
        return capacity.zones_by_state(extracts.read_centre_zones(self.spark, self.inputs),
                                       extracts.read_state_centre_zones(self.spark, self.inputs))

    @cached_property
    def official_names(self) -> DataFrame:
        """Names of the official districts, read once from the directories for this run."""
        work_dir(self.spark)
        return directory.official_names(extracts.read_urban_directory(self.spark, self.inputs),
                                        extracts.read_rural_directory(self.spark, self.inputs)).checkpoint(eager=True)
