"""Alert message templates and rendering."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit

# Alert ids are derived from these published texts, so any change reissues the alerts.
NOT_SEEN_TEMPLATE = "First new bill in {months} months from vendor {vendor}"
ACCRUAL_TEMPLATE = "Line items from vendor {vendor} in this invoice cover future periods (through {end})"
INCREASE_TEMPLATE = (
    "Monthly spend with {vendor} is ${spend} ({percent}%) higher than average."
)
OVERDUE_TEMPLATE = (
    "{vendor} generally charges between on {usual_day} day of each {grain} invoices are sent. "
    "On {day}, an invoice from {vendor} has not been received"
)
UNKNOWN_VENDOR = "nan"
INFINITE_PERCENT = "inf"


def render_template(template: str, **values: Column) -> Column:
    """Substitute columns for the ``{name}`` placeholders of a template, using concatenation."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if name:
            parts.append(values[name].cast("string"))
    return concat(*parts)
