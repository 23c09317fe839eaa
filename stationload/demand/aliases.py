"""Station aliases for the three rules used to match user input to a station."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STRICT = "strict"
DETAIL = "detail"
LOOSE = "loose"


class _Alias(NamedTuple):
    """A station alias, defined by a SQL expression. Lower tiers take precedence."""

    sql: str
    tier: int
    matched_by: str


# The prefix prevents collisions between station keys and numeric station names.
_NLC_ALIAS = _Alias("'#' || nlc", 0, "nlc")
_NAME_ALIASES = (
    _Alias("'=' || lower(unique_name)", 1, "name"),
    _Alias("'=' || lower(station_name)", 1, "name"),
)
_RULES = {
    STRICT: (_NLC_ALIAS, *_NAME_ALIASES, _Alias("'=' || lower(asc_code)", 1, "code")),
    DETAIL: (_Alias("'=' || nlc", 1, "nlc"), *_NAME_ALIASES),
    LOOSE: (
        _NLC_ALIAS,
        _Alias("'=' || lower(unique_name)", 1, "exact"),
        _Alias("'=' || lower(asc_code)", 1, "exact"),
    ),
}


def build_alias_table(stations: DataFrame, *rules: str) -> DataFrame:
    """Map each `rule` and `alias` to its best station match (`claim`). Defaults to all rules."""
    candidate_exprs = [
        f"'{rule}', {alias.sql}, struct({alias.tier} AS tier, first_row_id, {position} AS place,"
        f" nlc, '{alias.matched_by}' AS matched_by)"
        for rule in rules or _RULES
        for position, alias in enumerate(_RULES[rule])
    ]
    return (
        stations.selectExpr(
            f"stack({len(candidate_exprs)}, {', '.join(candidate_exprs)}) AS (rule, alias, claim)"
        )
        .groupBy("rule", "alias")
        .agg(F.min("claim").alias("claim"))
    )
