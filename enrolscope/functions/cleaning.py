"""Column expressions that clean and derive the fields of the service extracts.

Every function takes and returns a Spark ``Column`` built from built-in SQL
functions, so the work stays inside whole-stage code generation and no
Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from enrolscope.functions.constants import CANONICAL_STATES, STATE_ALIASES, STATE_GEO_NAMES

# Java regular expressions; (?U) makes \s match every Unicode white-space character,
# including the no-break space that ``trim`` and a plain \s leave alone.
_ANY_SPACE_RUN = r"(?U)\s+"
# Day-month-year with one or two digit day and month and a four digit year.
_DAY_MONTH_YEAR = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"
_TWO_DIGIT_DAY_MONTH = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"
# A decimal number: digits, optional sign, optional fractional part.
_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]*)?$"
_INTEGER_PART = r"^[+-]?[0-9]+"
_SIX_DIGITS = r"^[0-9]{6}\z"


def _map_literal(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def collapse_space(c: Column) -> Column:
    """Replace each run of Unicode white space by one space and trim the ends."""
    return F.trim(F.regexp_replace(c, _ANY_SPACE_RUN, " "))


def parse_service_date(c: Column) -> Column:
    """Read ``d-m-yyyy`` text as a date; anything else, or an impossible date, gives null."""
    # Two-digit days and months, the usual form, are put in the order of a plain cast, which
    # is several times faster than a date pattern.
    iso = F.concat(F.substring(c, 7, 4), F.substring(c, 3, 4), F.substring(c, 1, 2))
    return (F.when(c.rlike(_TWO_DIGIT_DAY_MONTH), iso.try_cast("date"))
            .when(c.rlike(_DAY_MONTH_YEAR), F.try_to_date(c, "d-M-yyyy")))


def month_bucket(date: Column) -> Column:
    """Calendar month of a date as ``yyyy-MM`` text; null for a null date."""
    # Putting the text together is faster than a date pattern, which years of other lengths need.
    months = F.array(*[F.lit(f"-{m:02d}") for m in range(1, 13)])
    plain = F.concat(F.year(date).cast("string"), F.get(months, F.month(date) - 1))
    return F.when(F.year(date).between(1000, 9999), plain).otherwise(F.date_format(date, "yyyy-MM"))


def canonical_state(c: Column, aliases: dict[str, str] | None = None,
                    allowed: tuple[str, ...] | None = None) -> Column:
    """Canonical state name of raw state text, or null when the line must be dropped.

    White space is collapsed, exact case-sensitive aliases are applied, the text is
    title-cased and the result is kept only if it is an allowed name.
    """
    aliases = STATE_ALIASES if aliases is None else aliases
    allowed = CANONICAL_STATES if allowed is None else allowed
    spaced = collapse_space(c)
    aliased = F.coalesce(F.try_element_at(_map_literal(aliases), spaced), spaced) if aliases else spaced
    titled = F.initcap(aliased)
    # A lookup in a map from each allowed name to itself keeps the title-cased text
    # or gives null, evaluating the cleaning chain once per row.
    allowed_map = _map_literal({name: name for name in allowed})
    cleaned = F.try_element_at(allowed_map, titled)
    # Most lines already carry a canonical name, which cleans to itself (the names are
    # title-cased words with single spaces and none is an alias); only the rest go
    # through the regular expressions.
    fast = [name for name in allowed if name not in aliases and collapse_text(name) == name
            and " ".join(w[:1].upper() + w[1:].lower() for w in name.split(" ")) == name]
    return F.when(c.isin(fast), c).otherwise(cleaned)


def collapse_text(text: str) -> str:
    """Python counterpart of ``collapse_space`` for constant names."""
    return " ".join(text.split())


# Words of ASCII letters with single spaces or dashes between them.
_PLAIN_NAME = r"^[A-Za-z]++(?:[ -][A-Za-z]++)*+\z"
# Names that clean to nothing.
_NO_KEY = r"(?U)^\s*\**\s*\z"


def district_key(c: Column) -> Column:
    """Matching key of a district name.

    In order: lower-case, trim white space, ``&`` to ``and``, delete ``*``, drop white
    space around ``-``, collapse white space; an empty result is null.  There is no
    final trim, so ``'Namakkal *'`` keys as ``'namakkal '``.
    """
    # Once white space is single spaces, the other steps need no expression for Unicode text.
    s = collapse_space(F.lower(c))
    s = F.replace(F.replace(s, F.lit("&"), F.lit("and")), F.lit("*"), F.lit(""))
    s = F.regexp_replace(s, "  +", " ")
    s = F.replace(F.replace(s, F.lit(" -"), F.lit("-")), F.lit("- "), F.lit("-"))
    # Plain names, by far the most, key to their lower case.  Comparing the key itself with
    # an empty text would work it out twice.
    return F.when(c.rlike(_PLAIN_NAME), F.lower(c)).when(has_district_key(c), s)


def has_district_key(c: Column) -> Column:
    """Whether ``district_key`` gives a key.

    Filters use this test: Spark copies a filtered expression into the filter, and with two
    copies of the key the generated code of a cleaning step is too long for Java to compile.
    """
    # Text that starts with a letter needs no pattern.
    lettered = (c >= F.lit("A")) & (c < F.lit("{"))
    return F.when(lettered, F.lit(True)).otherwise(F.coalesce(~c.rlike(_NO_KEY), F.lit(False)))


def location_label(c: Column) -> Column:
    """Display label of a place name: ``*`` removed, words capitalised, null as ``''``."""
    words = collapse_space(F.replace(c, F.lit("*"), F.lit("")))
    return F.coalesce(F.initcap(words), F.lit(""))


def decimal_code(c: Column) -> Column:
    """Numeric code of decimal text (``'403524'``, ``'403524.0'``), truncated toward zero.

    Text that is not a plain decimal number (``'NA'``, ``'abc'``, ``'999999x'``, empty)
    gives null.
    """
    return (F.when(c.rlike(_SIX_DIGITS), c.try_cast("bigint"))
            .when(c.rlike(_DECIMAL_TEXT), F.regexp_extract(c, _INTEGER_PART, 0).try_cast("bigint")))


def decimal_value(c: Column, default: float | None = None) -> Column:
    """Value of decimal text as a double, or ``default`` when it is not a decimal number."""
    parsed = F.when(c.rlike(_DECIMAL_TEXT), c.try_cast("double"))
    return parsed if default is None else F.coalesce(parsed, F.lit(float(default)))


def state_geo_name(state: Column) -> Column:
    """State name as the boundary map spells it."""
    return F.coalesce(F.try_element_at(_map_literal(STATE_GEO_NAMES), state), state)


def measure_total(*cols: Column) -> Column:
    """Sum of measure columns with nulls counted as 0."""
    total = None
    for c in cols:
        term = F.coalesce(c, F.lit(0))
        total = term if total is None else total + term
    return total


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, 0 when the divisor is 0 or null."""
    return F.coalesce(F.try_divide(num, den), F.lit(0.0))


def readable_feature(c: Column) -> Column:
    """Feature name as a label: each ``_`` becomes a space and each word is capitalised."""
    return F.initcap(F.translate(c, "_", " "))
