"""Business parameters of the data model, defaulting to the values currently in use."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from mixfacts.columns import RESERVED_COLUMNS
from mixfacts.errors import ConfigurationError

SEMESTER_PATTERN = "H[12][0-9]{4}"
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


@dataclass(frozen=True)
class Rules:
    """Job parameters that are set by the business rather than derived from the data."""

    # First day of the reporting week.
    week_anchor: str = "Sat"

    # Extra feed columns added to the grain of both fact tables.
    dimensions: Sequence[str] = ()

    # Sales channels. A channel is new-to-brand or continuing if its code contains the marker.
    new_marker: str = "nbrx"
    continuing_marker: str = "cbrx"
    response_channel: str = "nbrx_old"
    total_channel: str = "trx"
    total_members: Sequence[str] = ("cbrx", "nbrx_old")

    # Inclusive date range over which the funnel feed is calibrated against trusted sales.
    calibration_start: date = date(2021, 7, 1)
    calibration_end: date = date(2022, 12, 31)
    calibrated_feed: str = "prescriptions"
    rounded_touchpoint: str = "prescriptions"

    # Units. Delivery counts are split evenly across the potential clusters of an area.
    spend_unit: str = "spend"
    rating_unit: str = "GRP"
    split_units: Sequence[str] = ("impressions", "clicks")
    split_divisor: float = 2.0

    # Budget hierarchies, and the products whose activity is recorded by subtactic.
    product_families: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {"Resp": ("AM", "NP")}
    )
    subtactics: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {
            "detailing": ("detailing_excl_pulm_sf", "detailing_pulm_sf")
        }
    )
    subtactic_products: Sequence[str] = ("AM",)

    # Periods in which billed spend replaces planned spend, and the years that must reconcile.
    refreshed_semester: str = "H22022"
    refreshed_years: Sequence[int] = ()
    gate_years: Sequence[int] = (2020,)

    # Inclusive range of week start dates used by the response models.
    panel_start: date = date(2020, 1, 1)
    panel_end: date = date(2022, 12, 31)

    # Labels written to the output tables.
    refreshed_source: str = "Cleaned data"
    spend_metric: str = "spend_value"
    response_geo: str = "usa"
    campaign: str = "unknown"

    def __post_init__(self) -> None:
        lists = [
            self.total_members,
            self.split_units,
            self.subtactic_products,
            self.gate_years,
        ]
        lists += [self.dimensions, self.refreshed_years]
        for members in (
            *lists,
            *self.product_families.values(),
            *self.subtactics.values(),
        ):
            if isinstance(members, str) or not isinstance(members, Sequence):
                raise ConfigurationError(f"{members!r} must be given as a list")
        for name in self.dimensions:
            if (
                not name.isidentifier()
                or name in RESERVED_COLUMNS
                or self.dimensions.count(name) > 1
            ):
                raise ConfigurationError(f"{name!r} cannot name an extra dimension")
        if self.week_anchor not in WEEKDAYS:
            raise ConfigurationError(
                f"week_anchor must be one of {', '.join(WEEKDAYS)}"
            )
        if not re.fullmatch(SEMESTER_PATTERN, self.refreshed_semester):
            raise ConfigurationError(
                "refreshed_semester must be H1 or H2 followed by the year"
            )
        if self.calibration_start > self.calibration_end:
            raise ConfigurationError(
                "calibration_start must not be after calibration_end"
            )
        if (self.panel_end - self.panel_start).days < 6:
            raise ConfigurationError(
                "panel_start and panel_end must span at least a week"
            )
        if self.split_divisor <= 0:
            raise ConfigurationError("split_divisor must be positive")
