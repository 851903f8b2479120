"""Apply SQL templates to each of the six weather measures. ``{0}`` is the placeholder for the measure name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stormledger.functions.rows import stack
from stormledger.schemas import MEASURES


def build_measure_columns(template: str, alias_template: str = "{0}") -> list[Column]:
    """Build one column per measure from ``template``, aliased to the measure name by default."""
    return [
        F.expr(f"{template} AS {alias_template}".format(measure))
        for measure in MEASURES
    ]


def unpivot_measures(**templates: str) -> Column:
    """Return a generator expression with one row per measure: its name in ``measure`` and a column per template."""
    rows = {
        measure: {name: expr.format(measure) for name, expr in templates.items()}
        for measure in MEASURES
    }
    return stack("measure", rows)
