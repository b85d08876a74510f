"""Repair invalid metric readings from their imperial counterparts.

The report shows the metric measures, where one sentinel such as 9999 becomes a city's maximum.
The service sends most measures in two units, and both are rarely invalid at once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.readings import (
    PLAUSIBLE_RANGES,
    finite_or_null,
    plausible_or_null,
)
from skyledger.operators.quality import UNIT_TOLERANCE, UNIT_CONVERSIONS


def repair(observations: DataFrame) -> DataFrame:
    """Repair each row's metric measures and record the changes in ``repairs``.

    A value is restored from its imperial counterpart if it is ``missing`` or ``implausible``, is a
    Fahrenheit value in a Celsius column (``wrong_unit``), or is ``out_of_order`` with the other
    temperatures while the Fahrenheit values are in order. An implausible value without a usable
    counterpart becomes null. Other unit mismatches are unchanged, since either value could be right.
    """
    df = observations.withColumns(
        {f"twin_{m}": _convert_from_other_unit(m) for m in PLAUSIBLE_RANGES}
    )
    df = df.withColumn(
        "is_disordered", ~_is_avg_temp_in_range("c") & _is_avg_temp_in_range("f")
    )
    df = df.withColumns({f"fault_{m}": _fault_reason(m) for m in PLAUSIBLE_RANGES})
    repair_entries = [
        F.expr(
            f"if(fault_{m} IS NULL, array(), array(named_struct('measure', '{m}', "
            f"'fault', fault_{m}, 'old_value', {m}, 'new_value', twin_{m})))"
        )
        for m in PLAUSIBLE_RANGES
    ]
    repaired_cols = {
        m: F.expr(f"if(fault_{m} IS NULL, {m}, twin_{m})") for m in PLAUSIBLE_RANGES
    }
    df = df.withColumns({**repaired_cols, "repairs": F.concat(*repair_entries)})
    return df.select(*observations.columns, "repairs")


def build_repair_log(repaired: DataFrame) -> DataFrame:
    """Return one row per archive row and repaired measure."""
    return repaired.select("ingest_seq", "city", "date", F.inline("repairs"))


def _convert_from_other_unit(measure: str) -> Column:
    """Derive ``measure`` from its imperial counterpart, to one decimal. Null unless plausible."""
    value = F.lit(None).cast("double")
    for target, (source, factor, offset) in UNIT_CONVERSIONS.items():
        if measure == target:
            value = F.col(source) * factor + offset
        elif measure == source:
            value = (F.col(target) - offset) / factor
    return F.when(
        value.between(*PLAUSIBLE_RANGES[measure]), F.floor(value * 10 + 0.5) / 10
    )


def _is_avg_temp_in_range(unit: str) -> Column:
    return F.col(f"avg_temp_{unit}").between(
        F.col(f"min_temp_{unit}"), F.col(f"max_temp_{unit}")
    )


def _fault_reason(measure: str) -> Column:
    value = F.col(measure)
    converted = F.col(f"twin_{measure}")
    reason = F.when(
        finite_or_null(measure).isNull(), F.when(converted.isNotNull(), "missing")
    )
    reason = reason.when(plausible_or_null(measure).isNull(), "implausible")
    if measure.endswith("_temp_c"):
        is_mismatch = F.abs(value - converted) > UNIT_TOLERANCE
        fahrenheit = F.col(measure.removesuffix("c") + "f")
        reason = reason.when(is_mismatch & (value == fahrenheit), "wrong_unit")
        reason = reason.when(is_mismatch & F.col("is_disordered"), "out_of_order")
    return reason
