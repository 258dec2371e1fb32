"""Configuration for the thin-capitalisation report."""

from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

INPUT_TABLES = (
    "accounts",
    "trial_balance_map_entries",
    "map_entries",
    "trial_balance_amounts",
    "amount_payloads",
    "tree_nodes",
)

# Default financial year for reports.
YEAR = 2024
YEAR_END = datetime(YEAR, 12, 31)

DEBIT, CREDIT = "Wn", "Ma"
# Account side (debit or credit) for each mapping element name.
SIDE_NAMES = {"TreeNodeDebitId": DEBIT, "TreeNodeCreditId": CREDIT}


class Position(NamedTuple):
    """Form position numbers for a report line (`heading`) and its account rows (`detail`), with its captions."""

    heading: int
    detail: int
    english: str
    polish: str


# Form positions, with the English and Polish captions that identify them in report trees.
POSITIONS = (
    Position(1, 1, "Limit", "LIMIT | Thin cap"),
    Position(3, 4, "Interest paid", "Odsetki  zapłacone"),
    Position(
        5,
        6,
        "Interest capitalised",
        "Odsetki uznane za zapłacone (w tym skapitalizowane)",
    ),
    Position(
        7,
        8,
        "Interest depreciated",
        "Odsetki ujęte w wartości ŚT lub WNiP - odsetkowa część odpisu amortyzacyjnego",
    ),
    Position(9, 10, "Fees", "Opłaty"),
    Position(11, 12, "Commissions", "Prowizje"),
    Position(13, 14, "Premiums", "Premie"),
    Position(15, 16, "Other costs", "Inne koszty związane z finansowaniem"),
    Position(17, 18, "Lease interest", "Część odsetkowa raty leasingowej"),
    Position(19, 20, "Penalties", "Kary i opłaty za opóźnienie w spłacie zobowiązań"),
    Position(21, 22, "Collateral", "Koszty zabezpieczenia zobowiązań"),
    Position(
        23,
        24,
        "Exchange losses",
        "Różnice kursowe od odsetek zapłaconych i uznanych za zapłacone",
    ),
    Position(25, 26, "Financing income", "Przychody finansowania dłużnego"),
    Position(27, 28, "Interest received", "Odsetki  otrzymane"),
    Position(
        29,
        30,
        "Interest accrued",
        "Odsetki uznane za otrzymane (również skapitalizowane)",
    ),
    Position(
        31,
        32,
        "Equivalent income",
        "Inne przychody równoważne ekonomicznie odsetkom odpowiadające kosztom finansowania dłużnego",
    ),
    Position(
        33,
        34,
        "Exchange gains",
        "Różnice kursowe od odsetek otrzymanych i uznanych za otrzymane",
    ),
    Position(35, 36, "Excess", "Nadwyżka kosztów finansowania dłużnego"),
    Position(37, 37, "EBITDA", "EBITDA"),
    Position(38, 38, "Taxable income", "Przychody podatkowe"),
    Position(39, 40, "Taxable interest", "Odsetkowe przychody podatkowe"),
    Position(41, 41, "Deductible costs", "Koszty podatkowe"),
    Position(42, 43, "Depreciation", "Amortyzacja"),
    Position(44, 45, "Financing costs", "Koszty finansowania dłużnego"),
)
EXCESS, EBITDA = 35, 37
# Financing costs appear twice on the form: as the total at the top and as a component of EBITDA.
FINANCING_COSTS_TOTAL, FINANCING_COSTS = 2, 44


@dataclass(frozen=True)
class ThinCapRules:
    """Settings that select the report's accounts and nodes and control its presentation."""

    account_type: str = "Wynikowe"
    report_id: int = 22
    template_reports: tuple[int, ...] = (22, 27)
    excluded_nodes: tuple[int, ...] = (202,)
    root_node: int = 1
    financing_costs_node: int = 336
    caption_language: str = "english"
    uncaptioned_positions: tuple[int, ...] = (*range(4, 37, 2), 43, 45)
    # When a top-level line has its own balance, the legacy report multiplies it by the number of rows in its
    # subtree. Set to False to count that balance once.
    multiply_top_lines: bool = True

    def positions(self) -> dict[str, Position]:
        """Return positions keyed by their caption in `caption_language` ('english' or 'polish')."""
        return {
            getattr(position, self.caption_language): position for position in POSITIONS
        }

    def caption(self, heading: int) -> str:
        """Return the caption of the position with the given heading number."""
        return next(
            caption
            for caption, position in self.positions().items()
            if position.heading == heading
        )


STANDARD_RULES = ThinCapRules()
