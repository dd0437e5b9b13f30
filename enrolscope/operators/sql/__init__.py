"""DuckDB reference SQL for the analyses, used to test the Spark plans.

``prepared_inputs.sql`` restates the cleaning rules and the shared tables as SQL
over the raw tables (registered as views under their table names); each other
file is the final query of one analysis at its default parameters.
"""

from __future__ import annotations

from importlib import resources
from string import Template

from enrolscope.functions.constants import CANONICAL_STATES, STATE_ALIASES, STATE_GEO_NAMES

# Unicode white space, as Java's (?U)\s matches it, in RE2 syntax.
UNICODE_SPACE = r"[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _pairs(mapping: dict[str, str]) -> str:
    return ", ".join(f"({_quote(k)}, {_quote(v)})" for k, v in mapping.items())


def prepared_inputs_sql() -> str:
    """The shared WITH clause: prepared facts, rollup and district tables."""
    text = resources.files(__package__).joinpath("prepared_inputs.sql").read_text(encoding="utf-8")
    return Template(text).safe_substitute(
        WS=UNICODE_SPACE,
        STATE_ALIASES=_pairs(STATE_ALIASES),
        CANONICAL_STATES=", ".join(f"({_quote(s)})" for s in CANONICAL_STATES),
        STATE_GEO_NAMES=_pairs(STATE_GEO_NAMES),
    )


def reference_sql() -> dict[str, str]:
    """Full DuckDB SQL per analysis name."""
    prefix = prepared_inputs_sql()
    out = {}
    for entry in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name):
        name = entry.name
        if name.endswith(".sql") and name != "prepared_inputs.sql":
            out[name[:-4]] = prefix + "\n" + entry.read_text(encoding="utf-8")
    return out
