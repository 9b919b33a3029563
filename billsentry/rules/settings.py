"""Configurable thresholds for the alert rules."""

import hashlib
import json
import tomllib
from dataclasses import asdict, dataclass
from decimal import Decimal

from billsentry.functions.periods import MONTH, QUARTER, Grain


@dataclass(frozen=True, kw_only=True)
class SpendTier:
    """A spend range (bounds exclusive) that alerts above ``multiple`` times the moving average."""

    above: Decimal
    below: Decimal | None = None
    multiple: Decimal


# Lower tiers need a larger relative increase. Spend of exactly 1,000 or 10,000 matches no tier.
DEFAULT_TIERS = (
    SpendTier(above=Decimal(0), below=Decimal(1_000), multiple=Decimal(5)),
    SpendTier(above=Decimal(1_000), below=Decimal(10_000), multiple=Decimal(2)),
    SpendTier(above=Decimal(10_000), multiple=Decimal("0.5")),
)


@dataclass(frozen=True)
class RuleSettings:
    """Thresholds that determine when each rule triggers.

    Attributes:
        silence_days: Alert on an invoice that follows more than this many days of inactivity.
        accrual_days: Alert when service ends more than this many days after the invoice date.
        average_months: Months in the moving average of spend, including the assessed month.
        spend_floor: Minimum monthly spend that can trigger an alert.
        spend_tiers: Multiple of the average that spend must exceed, by spend range.
        monthly_streak: Consecutive billed months after which the next invoice is expected.
        quarterly_streak: Consecutive billed quarters after which the next invoice is expected.
    """

    silence_days: int = 90
    accrual_days: int = 90
    average_months: int = 12
    spend_floor: Decimal = Decimal(100)
    spend_tiers: tuple[SpendTier, ...] = DEFAULT_TIERS
    monthly_streak: int = 3
    quarterly_streak: int = 2

    def __post_init__(self):
        for name in ("average_months", "monthly_streak", "quarterly_streak"):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")

    @classmethod
    def from_toml(cls, text: str) -> "RuleSettings":
        """Parse settings from TOML keyed by attribute name. Missing keys use their defaults."""
        values = tomllib.loads(text, parse_float=Decimal)
        if "spend_floor" in values:
            values["spend_floor"] = Decimal(values["spend_floor"])
        if "spend_tiers" in values:
            values["spend_tiers"] = tuple(
                SpendTier(**{name: Decimal(number) for name, number in tier.items()})
                for tier in values["spend_tiers"]
            )
        return cls(**values)

    def fingerprint(self) -> str:
        """Return a short hash of the non-default settings, stable when new defaults are added."""
        defaults = asdict(RuleSettings())
        overrides = {
            name: value
            for name, value in asdict(self).items()
            if value != defaults[name]
        }
        return hashlib.sha256(json.dumps(overrides, default=str).encode()).hexdigest()[
            :16
        ]

    def streak(self, grain: Grain) -> int:
        """Return the number of consecutive billed periods after which an invoice is expected."""
        return {MONTH: self.monthly_streak, QUARTER: self.quarterly_streak}[grain]


DEFAULT_SETTINGS = RuleSettings()
