"""Declared schemas of the stored tables and the feed records."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _L, _D, _TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Box-score counts stored per player, season and team spell.
COUNT_COLUMNS = [
    "games", "minutes_total", "points", "two_made", "two_attempts", "three_made", "three_attempts",
    "ft_made", "ft_attempts", "rebounds", "assists", "steals", "blocks", "turnovers", "fouls",
]
PCT_COLUMNS = ["ft_pct", "two_pct", "three_pct", "field_pct"]

PLAYER_TOTALS = _struct([
    ("player_id", _S), ("player_name", _S), ("season", _I), ("source_ordinal", _L), ("team", _S),
    ("age", _I), ("position", _S), ("games", _L), ("minutes_total", _L), ("minutes_pg", _D),
    ("points", _L), ("two_made", _L), ("two_attempts", _L), ("three_made", _L), ("three_attempts", _L),
    ("ft_made", _L), ("ft_attempts", _L), ("rebounds", _L), ("assists", _L), ("steals", _L),
    ("blocks", _L), ("turnovers", _L), ("fouls", _L), ("ft_pct", _D), ("two_pct", _D),
    ("three_pct", _D), ("field_pct", _D), ("on_court_for", _L), ("on_court_against", _L),
    ("loaded_at", _TS),
])

FEED_PAGES = _struct([
    ("page_id", _L), ("season", _I), ("page_no", _I), ("url", _S), ("http_status", _I),
    ("fetched_at", _TS), ("body", _S), ("error", _S),
])

PLAYERS = _struct([
    ("player_id", _S), ("full_name", _S), ("birth_date", T.DateType()), ("position", _S),
    ("height_cm", _I), ("weight_kg", _I), ("debut_season", _I), ("updated_at", _TS),
])

SCORING_RULES = _struct([("rule_set", _S), ("stat", _S), ("weight", _D), ("updated_at", _TS)])

RULES_TABLE = _struct([("stat", _S), ("weight", _D)])

# Columns of the fact table that season ingest writes from feed records.
INGESTED_FACTS = _struct([
    ("player_id", _S), ("player_name", _S), ("name", _S), ("season", _I), ("source_ordinal", _L),
    ("team", _S), ("age", _I), ("position", _S), ("games", _L), ("minutes_pg", _D), ("points", _L),
    ("two_made", _L), ("two_attempts", _L), ("three_made", _L), ("three_attempts", _L),
    ("ft_made", _L), ("ft_attempts", _L), ("rebounds", _L), ("assists", _L), ("steals", _L),
    ("blocks", _L), ("turnovers", _L), ("fouls", _L), ("ft_pct", _D), ("two_pct", _D),
    ("three_pct", _D), ("field_pct", _D), ("on_court_for", _L), ("on_court_against", _L),
])

TABLES = {
    "player_totals": PLAYER_TOTALS,
    "feed_pages": FEED_PAGES,
    "players": PLAYERS,
    "scoring_rules": SCORING_RULES,
}
