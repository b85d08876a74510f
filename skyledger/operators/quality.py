"""Data quality rules for observations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.readings import PLAUSIBLE_RANGES, finite_or_null, has_valid_key
from skyledger.schemas import MEASURES

# Measures that are unit conversions of another measure: (source measure, factor, offset).
UNIT_CONVERSIONS = {
    "max_temp_f": ("max_temp_c", 1.8, 32),
    "min_temp_f": ("min_temp_c", 1.8, 32),
    "avg_temp_f": ("avg_temp_c", 1.8, 32),
    "wind_kph": ("wind_mph", 1.609344, 0),
    "precipitation_mm": ("precipitation_in", 25.4, 0),
}
UNIT_TOLERANCE = 0.25

# A rule is violated if any of its conditions holds. In the `finite_` columns NaN and infinities
# are null, so a missing value only violates `missing_measure`.
_MEASURE_RULES = {
    "missing_measure": [f"finite_{measure} IS NULL" for measure in MEASURES],
    "out_of_range": [
        f"finite_{measure} < {low} OR finite_{measure} > {high}"
        for measure, (low, high) in PLAUSIBLE_RANGES.items()
    ],
    "temp_order": [
        "finite_min_temp_c > finite_avg_temp_c",
        "finite_min_temp_c > finite_max_temp_c",
        "finite_avg_temp_c > finite_max_temp_c",
    ],
    "unit_mismatch": [
        f"abs(finite_{measure} - ({factor}D * finite_{source} + {offset})) > {UNIT_TOLERANCE}D"
        for measure, (source, factor, offset) in UNIT_CONVERSIONS.items()
    ],
}


def with_violated_rules(observations: DataFrame) -> DataFrame:
    """Add ``rules``, an array naming the rules that a row violates (empty for a valid row)."""
    violation_checks = {"bad_key": ~has_valid_key()}
    for name, conditions in _MEASURE_RULES.items():
        violation_checks[name] = F.expr(" OR ".join(conditions))
    rule_arrays = [
        F.when(check, F.lit([name])).otherwise(F.array())
        for name, check in violation_checks.items()
    ]
    df = observations.withColumns(
        {f"finite_{name}": finite_or_null(name) for name in MEASURES}
    )
    return df.select(*observations.columns, F.concat(*rule_arrays).alias("rules"))


def explode_violations(checked: DataFrame) -> DataFrame:
    """Return one row per archive row and violated rule."""
    return checked.select(
        "ingest_seq", F.explode("rules").alias("rule"), "city", "date"
    )
