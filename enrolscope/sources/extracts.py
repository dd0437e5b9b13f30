"""Readers for the raw service extracts and directories.

Each reader binds columns by name to an explicit schema: text fields stay text
(cleaning happens later, in column expressions), measures are 64-bit counts,
and a column missing from a file becomes a null column rather than shifting
its neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enrolscope.sources.csv_files import read_csv_by_header


@dataclass(frozen=True)
class FactSpec:
    """Shape of one fact extract: its table name and its age-band measures."""

    name: str
    table: str
    measures: tuple[str, ...]
    band_0_5: str | None
    band_5_17: str
    band_adult: str


ENROLMENT = FactSpec("enrolment", "enrolment_counts", ("age_0_5", "age_5_17", "age_18_greater"),
                     "age_0_5", "age_5_17", "age_18_greater")
DEMOGRAPHIC = FactSpec("demographic", "demographic_update_counts", ("demo_age_5_17", "demo_age_17_"),
                       None, "demo_age_5_17", "demo_age_17_")
BIOMETRIC = FactSpec("biometric", "biometric_update_counts", ("bio_age_5_17", "bio_age_17_"),
                     None, "bio_age_5_17", "bio_age_17_")
FACTS = {spec.name: spec for spec in (ENROLMENT, DEMOGRAPHIC, BIOMETRIC)}

TEXT_FIELDS = ("date", "state", "district", "pincode")


def extract_schema(spec: FactSpec) -> T.StructType:
    """Schema of a raw extract: place and date fields as text, counts as bigint."""
    fields = [T.StructField(name, T.StringType()) for name in TEXT_FIELDS]
    fields += [T.StructField(m, T.LongType()) for m in spec.measures]
    fields += [T.StructField("source_file", T.StringType()), T.StructField("received_at", T.TimestampType())]
    return T.StructType(fields)


URBAN_SCHEMA = T.StructType([
    T.StructField("localBodyCode", T.LongType()),
    T.StructField("localBodyNameEnglish", T.StringType()),
    T.StructField("localBodyTypeName", T.StringType()),
    T.StructField("stateCode", T.IntegerType()),
    T.StructField("stateNameEnglish", T.StringType()),
    T.StructField("districtCode", T.IntegerType()),
    T.StructField("districtNameEnglish", T.StringType()),
    T.StructField("pincode", T.StringType()),
])

RURAL_SCHEMA = T.StructType([
    T.StructField("stateCode", T.IntegerType()),
    T.StructField("stateNameEnglish", T.StringType()),
    T.StructField("districtCode", T.IntegerType()),
    T.StructField("districtNameEnglish", T.StringType()),
    T.StructField("subdistrictCode", T.IntegerType()),
    T.StructField("subdistrictNameEnglish", T.StringType()),
    T.StructField("villageCode", T.LongType()),
    T.StructField("villageNameEnglish", T.StringType()),
    T.StructField("pincode", T.StringType()),
    T.StructField("source_file", T.StringType()),
])

ZONES_SCHEMA = T.StructType([T.StructField("District", T.StringType()), T.StructField("Count", T.StringType())])

STATE_ZONES_SCHEMA = T.StructType([T.StructField("State", T.StringType()), *ZONES_SCHEMA.fields])

POPULATION_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("State", "District", "Area")]
    + [T.StructField(c, T.LongType()) for c in ("population_0_5", "population_5_17", "population_18_greater")])


def conform_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns from ``df`` by name, casting each to its type.

    A missing column becomes null.  Text that does not convert to a number becomes
    null instead of failing the job.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            src = df[field.name]
            source_type = df.schema[field.name].dataType
            if source_type == field.dataType:
                cols.append(src.alias(field.name))
            elif isinstance(source_type, T.StringType) and isinstance(field.dataType, T.NumericType):
                cols.append(F.when(src.rlike(r"^\s*[+-]?[0-9]+(\.0*)?\s*$"),
                                   F.regexp_extract(src, r"[+-]?[0-9]+", 0).try_cast(field.dataType))
                            .alias(field.name))
            else:
                cols.append(src.try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


@dataclass(frozen=True)
class ServiceInputs:
    """Locations of the inputs of the service analytics.

    ``fmt`` is ``"parquet"`` for tables or ``"csv"`` for folders of CSV drops with a
    header line, whose columns may come in any order.  Only the national analyses read
    ``state_zones`` and ``population``.
    """

    enrolment: str
    demographic: str
    biometric: str
    urban: str
    rural: str
    zones: str
    fmt: str = "parquet"
    state_zones: str | None = None
    population: str | None = None

    @classmethod
    def in_folder(cls, folder: str, fmt: str = "parquet") -> "ServiceInputs":
        """Inputs stored side by side in ``folder`` under their table names."""
        ext = ".parquet" if fmt == "parquet" else ""
        root = folder.rstrip("/")
        return cls(
            enrolment=f"{root}/{ENROLMENT.table}{ext}",
            demographic=f"{root}/{DEMOGRAPHIC.table}{ext}",
            biometric=f"{root}/{BIOMETRIC.table}{ext}",
            urban=f"{root}/urban_local_bodies{ext}",
            rural=f"{root}/rural_villages{ext}",
            zones=f"{root}/centre_zones{ext}",
            fmt=fmt,
            state_zones=f"{root}/state_centre_zones{ext}",
            population=f"{root}/district_population{ext}",
        )

    def fact_path(self, fact: str) -> str:
        return getattr(self, fact)


def _read(spark: SparkSession, path: str, schema: T.StructType, fmt: str) -> DataFrame:
    if fmt == "csv":
        return read_csv_by_header(spark, path, schema)
    # With the schema given, each file is bound by name; a column that one file lacks is
    # null for its lines only.
    return spark.read.schema(schema).parquet(path)


def read_fact_extract(spark: SparkSession, inputs: ServiceInputs, fact: str) -> DataFrame:
    """Raw lines of one fact extract, with its explicit schema."""
    return _read(spark, inputs.fact_path(fact), extract_schema(FACTS[fact]), inputs.fmt)


def read_urban_directory(spark: SparkSession, inputs: ServiceInputs) -> DataFrame:
    """Urban local bodies directory, one line per body and pincode."""
    return _read(spark, inputs.urban, URBAN_SCHEMA, inputs.fmt)


def read_rural_directory(spark: SparkSession, inputs: ServiceInputs) -> DataFrame:
    """Rural village directory, one line per village."""
    return _read(spark, inputs.rural, RURAL_SCHEMA, inputs.fmt)


def read_centre_zones(spark: SparkSession, inputs: ServiceInputs) -> DataFrame:
    """Published service-centre counts per district."""
    return _read(spark, inputs.zones, ZONES_SCHEMA, inputs.fmt)


def read_state_centre_zones(spark: SparkSession, inputs: ServiceInputs) -> DataFrame:
    """Published service-centre counts per district of several states."""
    return _read(spark, inputs.state_zones, STATE_ZONES_SCHEMA, inputs.fmt)


def read_population(spark: SparkSession, inputs: ServiceInputs) -> DataFrame:
    """Projected residents per district and area."""
    return _read(spark, inputs.population, POPULATION_SCHEMA, inputs.fmt)
