"""Configuration for the posting export."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal

INPUT_TABLES = (
    "bank_statement_details",
    "dimensions_controlling",
    "dimensions_accountant",
    "dimensions_key_account",
    "lookups",
)


@dataclass(frozen=True)
class PostingRules:
    """Accounting labels and rates. Labels are compared ignoring case and trailing spaces.

    The source data has two spellings of "private", with different effects: one suppresses an expense's VAT fields,
    the other posts a deferred expense a second time. List both under one setting to treat them alike.
    """

    home_currency: str = "PLN"
    business_type: str = "sluzbowy"
    hidden_vat_types: tuple[str, ...] = ("prywatny",)
    posted_twice_types: tuple[str, ...] = ("prywatne",)
    private_account: str = "100-01"
    no_vehicle_type: str = "Brak wyboru"
    vat_percents: Mapping[str, int | Decimal] = field(
        default_factory=lambda: {"23%": 23, "8%": 8, "5%": 5}
    )
    # Fail on a zero split total or a zero payment with no exchange rate, instead of quarantining it.
    fail_on_zero: bool = False

    @property
    def private_types(self) -> tuple[str, ...]:
        """All expenditure types that indicate private spending."""
        return (*self.hidden_vat_types, *self.posted_twice_types)


STANDARD_RULES = PostingRules()
