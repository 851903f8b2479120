"""Threshold rules that flag weather as an outage risk."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from stormledger.functions.numbers import NAN_TO_NULL_SQL


@dataclass(frozen=True)
class RiskRule:
    """A rule that triggers when a measure is outside its safe range. The safe range includes both bounds."""

    name: str
    measure: str
    low: float = -math.inf
    high: float = math.inf

    @property
    def fires(self) -> str:
        """The rule as a non-nullable SQL predicate. A null or NaN measure evaluates to false."""
        value = NAN_TO_NULL_SQL.format(self.measure)
        return f"coalesce({value} < double('{self.low}') OR {value} > double('{self.high}'), false)"


# The safe range of each measure.
RISK_RULES = (
    RiskRule("wind", "windspeed_kph", high=35),
    RiskRule("precip", "precip_mm", high=0.5),
    RiskRule("temperature", "temperature_c", low=0, high=30),
    RiskRule("humidity", "humidity_pct", low=30, high=70),
    RiskRule("pressure", "pressure_hpa", low=1000, high=1010),
)

RULE_BITS = {rule.name: 1 << position for position, rule in enumerate(RISK_RULES)}


def at_risk() -> Column:
    """Check whether a row's measures trigger any risk rule."""
    return F.expr(" OR ".join(rule.fires for rule in RISK_RULES))


def triggered_rules_mask() -> Column:
    """Return a row's triggered rules as a bitmask of ``RULE_BITS``; 0 if none is triggered."""
    return F.expr(
        " + ".join(
            f"IF({rule.fires}, {RULE_BITS[rule.name]}, 0)" for rule in RISK_RULES
        )
    )


def format_rule_names(mask: str) -> Column:
    """Decode a ``triggered_rules_mask`` value into comma-separated rule names."""
    names = ", ".join(
        f"IF(({mask} & {bit}) != 0, '{name}', NULL)" for name, bit in RULE_BITS.items()
    )
    return F.expr(f"concat_ws(',', {names})")
