"""KPI formulas and display formats, as column expressions.

Rounding follows the report's conventions: computed on doubles, halves away
from zero (Spark's ``round`` is HALF_UP on the double's decimal form).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def occupancy_percentage(occupied: Column, capacity: Column) -> Column:
    """Occupied rooms over capacity times 100, two decimals, not capped; null without capacity."""
    return F.when(capacity > 0, F.round(occupied.cast("double") / capacity.cast("double") * 100.0, 2))


def adr(net_revenue: Column, occupied: Column) -> Column:
    """Average daily rate: net revenue per occupied room, whole number."""
    return F.when(occupied > 0, F.round(net_revenue.cast("double") / occupied.cast("double"), 0))


def percent_text(value: Column) -> Column:
    """``87.5`` -> ``'87.50%'``; no grouping separator."""
    return F.when(value.isNotNull(), F.format_string("%.2f%%", value.cast("double")))


def euro_text(value: Column) -> Column:
    """``1130.86`` -> ``'1130.86 €'``; decimals keep their exact digits."""
    text = F.when(value.isNotNull(), value.cast("decimal(38,2)").cast("string"))
    return F.when(value.isNotNull(), F.concat(text, F.lit(" €")))


def report_file_name(hotel_id: Column, start: Column, end: Column, extension: Column) -> Column:
    """``kpi_<hotel>_<yyyy_MM_dd>_to_<yyyy_MM_dd>.<ext>``."""
    return F.concat(F.lit("kpi_"), hotel_id.cast("string"), F.lit("_"),
                    F.date_format(start, "yyyy_MM_dd"), F.lit("_to_"),
                    F.date_format(end, "yyyy_MM_dd"), F.lit("."), extension)
