"""Site-specific configuration."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from decimal import Decimal

from crewledger.settings import FISCAL_YEAR_FIRST_MONTH, FULL_WEEK_HOURS, LANGUAGE


@dataclass(frozen=True)
class Site:
    """Settings for a single site. Defaults to the head office configuration."""

    name: str = "uk"
    language: str = LANGUAGE

    # Employers included in the benefits provider extract, and the inclusion window for leavers.
    employers: Sequence[str] = ("Quorvane UK", "Quorvane Ireland")
    leaver_days_back: int = 30
    leaver_days_ahead: int = 180
    full_week_hours: Decimal | int = FULL_WEEK_HOURS

    # Country codes for foreign offices. All other offices default to the home country.
    office_countries: Mapping[str, str] = field(
        default_factory=lambda: {"Dublin": "IRL"}
    )
    home_country: str = "GBR"

    # The lookup_type of each code list in lookup_values.
    sex_lookup: str = "SEX"
    country_lookup: str = "COUNTRY"
    benefit_lookup: str = "BENEFIT_ITEM"
    ledger_lookup: str = "LEDGER"

    # A benefit's element group name is its lookup code, usually preceded by this marker.
    group_marker: str = "Benefit_"

    # LIKE pattern for ledger codes that map balances. "_" is a wildcard: matches BALANCE, not BAL.
    balance_codes: str = "BAL_%"

    # Legislation whose balances are posted, and constants for the ledger import file.
    legislation: str = "GB"
    fiscal_year_first_month: int = FISCAL_YEAR_FIRST_MONTH
    subsidiary: str = "2"
    currency: str = "GBP"
    journal_id_suffix: str = "99"
    memo_label: str = "UK Payroll"
    unused_segment: str = " "

    @classmethod
    def from_file(cls, path: str | os.PathLike) -> Site:
        """Load settings from a TOML file. Omitted settings use their defaults."""
        with open(path, "rb") as file:
            return cls(**tomllib.load(file, parse_float=Decimal))

    def overridden(self, **settings: object) -> Site:
        """Return a copy with the given settings overridden, ignoring None values."""
        overrides = {
            name: value for name, value in settings.items() if value is not None
        }
        return replace(self, **overrides)


IRELAND = Site(
    name="ie",
    employers=("Quorvane Ireland", "Quorvane UK", "Quorvane Services"),
    leaver_days_back=90,
    leaver_days_ahead=60,
    full_week_hours=39,
    office_countries={"Dublin": "IE"},
    home_country="GB",
    legislation="IE",
    fiscal_year_first_month=1,
    subsidiary="5",
    currency="EUR",
    memo_label="IE Payroll",
)
