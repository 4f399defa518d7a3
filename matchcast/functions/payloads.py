"""Parse the live feed's semi-structured JSON using Spark's variant type.

A variant preserves a value's JSON type, so the number 1 differs from the string "1". Casting to a
struct of variants yields null for a non-object, a null field for a missing key and a non-null
field for a key set to JSON null. ``coalesce`` over these fields therefore falls back only when a
key is missing, which is the behaviour required for the feed's alternative key names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    map_values,
    nullif,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from matchcast.functions.text import strip_whitespace

UNKNOWN_PERIOD = "UNKNOWN"
TEAM_STATISTICS = ("on_target", "off_target", "fouls", "corners", "yellow_cards")

_SIDES_SCHEMA = "struct<home:variant, away:variant>"
_ENVELOPE_SCHEMA = (
    "struct<success:variant, results:struct<"
    "timer:struct<q:variant, period:variant>, time_status:variant, period:variant, "
    f"scores:variant, score:variant, stats:{_SIDES_SCHEMA}>>"
)
_SCOREBOARD_SCHEMA = (
    "struct<home:variant, away:variant, home_score:variant, away_score:variant>"
)
_TEAM_STATISTICS_SCHEMA = (
    "struct<" + ", ".join(f"{key}:string" for key in TEAM_STATISTICS) + ">"
)

_JSON_SUCCESS_VALUES = ("1", "1.0", "true")
_JSON_FALSY_VALUES = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")


def parse_payload(payload: Column) -> Column:
    """Parse ``[payload, sentinel]``; without the sentinel, the parser ignores trailing text."""
    return try_parse_json(
        concat(lit("["), payload, lit(","), _end_sentinel(payload), lit("]"))
    )


def is_valid_json(parsed: Column, payload: Column) -> Column:
    return try_variant_get(parsed, "$[1]", "string").eqNullSafe(_end_sentinel(payload))


def _end_sentinel(payload: Column) -> Column:
    """Use the payload's hash as the sentinel, since a payload could itself end with a constant."""
    return xxhash64(payload).cast("string")


def extract_envelope(parsed: Column) -> Column:
    """Extract ``success`` and the known ``results`` fields; null if the payload is not an object."""
    return try_variant_get(parsed, "$[0]", _ENVELOPE_SCHEMA)


def is_failed_response(parsed: Column, envelope: Column) -> Column:
    """Check whether the feed response is unsuccessful or has no results."""
    results_json = coalesce(
        to_json(try_variant_get(parsed, "$[0].results", "variant")), lit("null")
    )
    succeeded = coalesce(
        to_json(envelope["success"]).isin(*_JSON_SUCCESS_VALUES), lit(False)
    )
    # Results with statistics cannot be empty, so most rows skip JSON serialization.
    return ~succeeded | (
        envelope["results"]["stats"].isNull() & results_json.isin(*_JSON_FALSY_VALUES)
    )


def _variant_to_string(value: Column) -> Column:
    text = strip_whitespace(value.try_cast("string"))
    return when(is_variant_null(value), "None").otherwise(text)


def period(results: Column) -> Column:
    """Return the match period from the timer, falling back to the status if it is blank."""
    timer = _variant_to_string(
        coalesce(results["timer"]["q"], results["timer"]["period"])
    )
    status = _variant_to_string(coalesce(results["time_status"], results["period"]))
    return coalesce(nullif(timer, lit("")), status, lit(UNKNOWN_PERIOD))


def extract_statistics_block(results: Column, payload: Column) -> Column:
    """Return ``stats`` if it has a home side, else the first ``results`` field with both sides.

    Variants sort their keys, so the less common fallback re-parses the payload to preserve the
    original key order.
    """
    fields = map_values(from_json(payload, "results map<string,variant>")["results"])
    candidates = F.filter(
        fields.try_cast(f"array<{_SIDES_SCHEMA}>"),
        lambda field: field["home"].isNotNull() & field["away"].isNotNull(),
    )
    stats = results["stats"]
    return when(stats["home"].isNotNull(), stats).otherwise(get(candidates, 0))


def extract_team_statistics(side: Column) -> Column:
    """Cast one team's statistics to a struct of strings; null if missing or not an object."""
    return side.try_cast(_TEAM_STATISTICS_SCHEMA)


def extract_scoreboard(results: Column) -> Column:
    return coalesce(results["scores"], results["score"]).try_cast(_SCOREBOARD_SCHEMA)


def goals(scoreboard: Column, side: str) -> Column:
    return coalesce(scoreboard[side], scoreboard[f"{side}_score"])


def extract_numeric_text(text: Column, variant: Column, path: str = "$") -> Column:
    """Return ``text``, the string value at ``path`` in a variant, mapping JSON ``true`` to "1".

    Variant casts are slow, so the variant is read only to distinguish the boolean ``true`` from
    the string "true".
    """
    int_text = try_variant_get(variant, path, "int").cast("string")
    return when(text == "true", int_text).otherwise(text)
