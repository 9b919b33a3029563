"""Detect each vendor's recurring charges and the bills missing from them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    greatest,
    lead,
    lit,
    md5,
    median,
    min_by,
    mode,
    struct,
    when,
)

from billsentry.models.beats import BILL_COLUMNS, add_cadence_steps, cadence_field
from billsentry.models.chains import STEP_PROBABILITIES, find_series_members
from billsentry.operators.activity import filter_attributed
from billsentry.operators.calendars import latest_invoice_date
from billsentry.operators.current import get_current_headers, get_current_lines
from billsentry.operators.joins import broadcast_if_small, lookup_join
from billsentry.operators.ordering import with_row_number
from billsentry.schema import AMOUNT_TYPE, ITEM, VENDOR
from billsentry.session import stage_table

# A bill counts as missed once this many cadence periods have passed since the previous bill.
MAX_INACTIVE_STEPS = 1.5


@dataclass(frozen=True)
class RecurringCharges:
    """All ``bills`` and the series ``members`` among them, with ``series_id`` and cadence ``beat``.

    A bill is a current header with a vendor, a date and a positive amount. A vendor may have
    several concurrent series, even with the same price or billing day. They are distinguished by
    amount, item and offset within the period (see :mod:`billsentry.models.chains`). Service periods
    are ignored. A bill belongs to at most one series, and to none if it follows no cadence.
    """

    bills: DataFrame
    members: DataFrame

    @classmethod
    def find(
        cls, headers: DataFrame, lines: DataFrame | None = None
    ) -> "RecurringCharges":
        """Detect series in all bills. With ``lines``, a bill takes the item of its largest line."""
        bills = stage_table(_number_bills(headers, lines), "bills")
        first_invoice_id = min_by("invoice_id", "bill").over(
            Window.partitionBy("series")
        )
        members = (
            find_series_members(bills.drop("invoice_id"))
            .join(bills.select("bill", "invoice_id"), "bill")
            .select(
                md5(first_invoice_id).alias("series_id"),
                "beat",
                "invoice_id",
                *BILL_COLUMNS
            )
        )
        return cls(bills, stage_table(members, "series-bills"))

    def series(self) -> DataFrame:
        """Return one row per series, with its cadence, median amount and next expected date.

        ``missed_bills`` counts the periods without a bill. ``regularity`` is the fraction of bills
        after the first that arrived within half the cadence's ``slack_days``. ``status`` is
        ``on_schedule``, ``overdue`` or ``ended``, as of the latest invoice date across all bills.
        """
        period_days = cadence_field("days")
        slack_days = cadence_field("slack_days")
        steps = F.round(datediff("next_date", "invoice_date") / period_days).cast("int")
        deviation_days = F.abs(
            datediff("next_date", add_cadence_steps("invoice_date", steps))
        )
        next_expected_date = add_cadence_steps("last_invoice_date", 1)
        days_late = datediff(latest_invoice_date(self.bills), next_expected_date)
        status = (
            when(days_late <= slack_days, "on_schedule")
            .when(
                days_late <= (len(STEP_PROBABILITIES) - 1) * period_days + slack_days,
                "overdue",
            )
            .otherwise("ended")
        )
        return (
            self._with_next_date()
            .groupBy("series_id", VENDOR, "beat")
            .agg(
                mode(ITEM, deterministic=True).alias(ITEM),
                cadence_field("cadence").alias("cadence"),
                count("*").alias("bills"),
                F.sum(greatest(steps - 1, lit(0))).alias("missed_bills"),
                avg((2 * deviation_days <= slack_days).cast("int")).alias("regularity"),
                median("amount").try_cast(AMOUNT_TYPE).alias("typical_amount"),
                F.min("invoice_date").alias("first_invoice_date"),
                F.max("invoice_date").alias("last_invoice_date"),
            )
            .withColumns({"next_expected_date": next_expected_date, "status": status})
            .drop("beat")
        )

    def silences(self) -> DataFrame:
        """Return each bill followed by a gap over ``MAX_INACTIVE_STEPS``, joined to its series.

        ``expected_date`` is one period after the bill. The gap ends on ``resumed_on`` or, if that
        is null, on the latest invoice date across all bills.
        """
        gap_end = coalesce("next_date", latest_invoice_date(self.bills))
        return (
            self._with_next_date()
            .filter(
                datediff(gap_end, "invoice_date")
                > MAX_INACTIVE_STEPS * cadence_field("days")
            )
            .select(
                "series_id",
                "invoice_id",
                add_cadence_steps("invoice_date", 1).alias("expected_date"),
                col("next_date").alias("resumed_on"),
            )
            .join(self.series(), "series_id")
        )

    def _with_next_date(self) -> DataFrame:
        series_window = Window.partitionBy("series_id").orderBy("bill")
        return self.members.withColumn(
            "next_date", lead("invoice_date").over(series_window)
        )


def detect_recurring_series(
    headers: DataFrame, lines: DataFrame | None = None
) -> DataFrame:
    """Return one row per recurring series in ``headers`` (see :meth:`RecurringCharges.series`)."""
    return RecurringCharges.find(headers, lines).series()


def _number_bills(headers: DataFrame, lines: DataFrame | None) -> DataFrame:
    """Number bills in vendor and date order, and add each vendor's date ``span`` in days."""
    bills = filter_attributed(get_current_headers(headers)).filter(
        col("total_amount") > 0
    )
    if lines is None:
        bills = bills.withColumn(ITEM, lit(None).cast("string"))
    else:
        main_items = (
            get_current_lines(lines)
            .dropna(subset=["invoice_id", ITEM])
            .groupBy("invoice_id")
            .agg(F.max(struct("total_amount", ITEM))[ITEM].alias(ITEM))
        )
        bills = bills.join(main_items, "invoice_id", "left")
    duplicate_keys = [VENDOR, "invoice_date", "amount", ITEM]
    bills = bills.withColumnRenamed("total_amount", "amount").select(
        *duplicate_keys, "invoice_id"
    )
    bills = with_row_number(bills, bills.columns, "bill")
    bill_groups = bills.groupBy(*duplicate_keys).agg(
        F.min("bill").alias("first"), count("*").alias("copies")
    )
    duplicate_groups = broadcast_if_small(
        bill_groups.filter("copies > 1").drop("copies")
    )
    span_days = datediff(F.max("invoice_date"), F.min("invoice_date")) + 1
    vendor_spans = broadcast_if_small(
        bills.groupBy(VENDOR).agg(span_days.alias("span"))
    )
    return (
        lookup_join(
            lookup_join(bills, vendor_spans, [VENDOR]),
            duplicate_groups,
            duplicate_keys,
            "left",
        )
        .withColumn("copy", col("bill") - coalesce("first", "bill"))
        .select(*BILL_COLUMNS, "span", "invoice_id")
    )
