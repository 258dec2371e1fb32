"""Command-line interface."""

import argparse
import json
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path
from typing import NamedTuple

from pyspark.sql.streaming import StreamingQuery

from ledgerspark.catalog import get_all_queries
from ledgerspark.functions.dates import month_ends
from ledgerspark.plans.bank import jobs as bank
from ledgerspark.plans.closing import jobs as closing
from ledgerspark.plans.cutover.jobs import run_cutover
from ledgerspark.plans.ledger import jobs as ledger
from ledgerspark.plans.ledger.rules import ThinCapRules
from ledgerspark.plans.postings import corrections, export
from ledgerspark.plans.postings import jobs as postings
from ledgerspark.plans.postings.rules import PostingRules
from ledgerspark.plans.settlements import jobs as settlements
from ledgerspark.session import build_session
from ledgerspark.sources.books import Books
from ledgerspark.sources.mapped import SourceMap
from ledgerspark.sources.tables import Table
from ledgerspark.streaming import ledger as ledger_streams
from ledgerspark.streaming import settlements as settlement_streams
from ledgerspark.streaming import statements as statement_streams
from ledgerspark.streaming.runtime import Pace, read_input_stream

Arguments = argparse.Namespace


class StreamSpec(NamedTuple):
    """A streaming job's start function, its streaming input tables, and whether it also takes `Books`."""

    start: Callable[..., StreamingQuery]
    tables: list[str]
    reads_books: bool = False


def month(text: str) -> str:
    """Normalize a month to the YYYY-MM partition format. Any other format would silently match no partitions."""
    return f"{datetime.strptime(text, '%Y-%m'):%Y-%m}"


def header_map(text: str) -> dict[str, str]:
    """Return the ledger system's header mapping for "ledger"; otherwise load the mapping from a JSON file."""
    return (
        export.LEDGER_HEADERS
        if text == "ledger"
        else json.loads(Path(text).read_text(encoding="utf-8"))
    )


def source_map(path: str) -> SourceMap:
    """Load the source table and column mapping from a JSON file."""
    return SourceMap.from_json(Path(path).read_text(encoding="utf-8"))


STATEMENT_LINES_TABLE = "bank_statement_details"
STREAMS = {
    "postings": StreamSpec(
        statement_streams.start_posting_export,
        [STATEMENT_LINES_TABLE],
        reads_books=True,
    ),
    "transactions": StreamSpec(
        statement_streams.start_deduplication, [STATEMENT_LINES_TABLE]
    ),
    "daily-totals": StreamSpec(
        statement_streams.start_daily_totals, [STATEMENT_LINES_TABLE]
    ),
    "note-matching": StreamSpec(
        statement_streams.start_note_matching,
        [STATEMENT_LINES_TABLE, "dimensions_accountant"],
    ),
    "settlement-totals": StreamSpec(
        settlement_streams.start_settlement_totals, ["report_data"]
    ),
    "current-mappings": StreamSpec(
        ledger_streams.start_current_mappings,
        ["trial_balance_map_entries"],
        reads_books=True,
    ),
    "thin-cap-totals": StreamSpec(
        ledger_streams.start_thin_cap_totals,
        ["trial_balance_amounts"],
        reads_books=True,
    ),
}

OPTIONS = {
    "name": {
        "choices": list(get_all_queries()),
        "metavar": "NAME",
        "help": "a result that the list command shows",
    },
    "job": {"choices": list(STREAMS)},
    "--inbox": {
        "required": True,
        "help": "folder with a subfolder of arriving Parquet files per table",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running and look for files this often, such as '1 minute'",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "stamp of the trial balance",
    },
    "--stamp": {
        "type": datetime.fromisoformat,
        "help": "stamp of one run (default: every run)",
    },
    "--tenant": {"type": int, "help": "one tenant's id (default: every tenant)"},
    "--year": {"type": int, "required": True},
    "--months": {
        "type": month,
        "nargs": "+",
        "metavar": "YYYY-MM",
        "help": "replace only these months",
    },
    "--captions": {
        "choices": ["english", "polish"],
        "default": "english",
        "help": "language of the report tree",
    },
    "--strict": {
        "action": "store_true",
        "help": "stop on faulty input instead of setting it aside",
    },
    "--redo": {"action": "store_true", "help": "also rebuild what is already stored"},
    "--step": {
        "type": int,
        "default": 3,
        "metavar": "MONTHS",
        "help": "commit after this many months (default: 3)",
    },
    "--salts": {
        "type": int,
        "help": "state keys per line in note-matching; fixed at the first start",
    },
    "--headers": {
        "type": header_map,
        "metavar": "ledger|FILE",
        "help": "other headers for the upload's columns",
    },
    "--sources": {
        "type": source_map,
        "metavar": "FILE",
        "help": "JSON map of the source's tables and columns",
    },
}


def export_postings(books: Books, given: Arguments) -> None:
    """Convert all statement lines to purchase-register postings."""
    postings.run_export(books, given.output, PostingRules(fail_on_zero=given.strict))


def upload_files(books: Books, given: Arguments) -> None:
    """Write the postings as monthly text files with control totals."""
    books.check(postings.INPUT_TABLES)
    postings.upload_postings(books, given.output, given.months, given.headers)


def book_postings(books: Books, given: Arguments) -> None:
    """Record the postings of a closed period as booked."""
    corrections.book_postings(books, given.output)


def correct_postings(books: Books, given: Arguments) -> None:
    """Write the reversals and rebookings that bring the booked postings up to date."""
    corrections.issue_corrections(books, given.output)


def cutover(books: Books, given: Arguments) -> None:
    """Import accounting data from a different schema, write the upload files, and show control totals."""
    run_cutover(
        books.spark, given.input, given.output, given.sources, given.headers
    ).show(200, truncate=False)


def import_statements(books: Books, given: Arguments) -> None:
    """Load bank statement text files from the input directory."""
    bank.import_statement_files(books.spark, given.input, given.output)


def settlement_report(books: Books, given: Arguments) -> None:
    """Merge the stored receivable, payable and overdue reports."""
    settlements.run_settlement_report(
        books, given.output, given.stamp, strict=given.strict
    )


def merge_item_states(books: Books, given: Arguments) -> None:
    """Merge the latest state of each settlement item into the state table."""
    settlements.merge_item_states(books, given.output)


def thin_cap_report(books: Books, given: Arguments) -> None:
    """Build thin-capitalisation reports."""
    ledger.run_thin_cap_report(
        books,
        given.output,
        given.as_of,
        given.tenant,
        _build_thin_cap_rules(given),
        given.strict,
    )


def thin_cap_history(books: Books, given: Arguments) -> None:
    """Backfill thin-capitalisation report lines for each month-end of a year."""
    month_end_dates = month_ends(given.year)
    ledger.backfill_thin_cap(
        books,
        given.output,
        month_end_dates,
        given.redo,
        given.step,
        _build_thin_cap_rules(given),
    )


def load_trial_balance(books: Books, given: Arguments) -> None:
    """Parse the trial balance documents into a typed table."""
    ledger.load_trial_balance(books, given.output, given.months)


def close(books: Books, given: Arguments) -> None:
    """Run or resume the month-end close."""
    closing.MonthEndClose(
        books, given.output, given.as_of, thin_cap_rules=_build_thin_cap_rules(given)
    ).run().show()


def publish_reports(books: Books, given: Arguments) -> None:
    """Upsert every tenant's finished reports into the store at the output location."""
    closing.publish_reports(
        books, given.output, given.as_of, _build_thin_cap_rules(given)
    )


def stream(books: Books, given: Arguments) -> None:
    """Run a streaming job on the files available in its inbox, or keep it running on a trigger interval."""
    spec = STREAMS[given.job]
    inputs = [
        read_input_stream(books.spark, table, f"{given.inbox}/{table}")
        for table in spec.tables
    ]
    if spec.reads_books:
        inputs.append(books)
    options = {"salts": given.salts} if given.job == "note-matching" else {}
    spec.start(*inputs, given.output, Pace(given.every), **options).awaitTermination()


def query(books: Books, given: Arguments) -> None:
    """Run a named query, overwrite the output table with its result, and show the first rows."""
    Table(books.spark, given.output).replace(
        get_all_queries()[given.name](books.spark, given.input)
    ).read().show()


COMMANDS = {
    export_postings: ["--strict"],
    upload_files: ["--months", "--headers"],
    book_postings: [],
    correct_postings: [],
    cutover: ["--sources", "--headers"],
    import_statements: [],
    settlement_report: ["--stamp", "--strict"],
    merge_item_states: [],
    thin_cap_report: ["--as-of", "--tenant", "--captions", "--strict"],
    thin_cap_history: ["--year", "--redo", "--step", "--captions"],
    load_trial_balance: ["--months"],
    close: ["--as-of", "--captions"],
    publish_reports: ["--as-of", "--captions"],
    stream: ["job", "--inbox", "--every", "--salts"],
    query: ["name"],
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = argparse.ArgumentParser(
        prog="ledgerspark", description="Bookkeeping jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser(
        "list", help="Show the results that the query command offers."
    ).set_defaults(run=None)
    for command, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(run=command)
        subparser.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        subparser.add_argument("--output", required=True, help="folder to write to")
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])

    args = parser.parse_args(argv)
    if args.run is None:
        summaries = [
            f"{name:32}{query_fn.__doc__.splitlines()[0]}\n"
            for name, query_fn in get_all_queries().items()
        ]
        print("".join(summaries), end="")
    else:
        args.run(Books(build_session(), args.input), args)


def _build_thin_cap_rules(given: Arguments) -> ThinCapRules:
    return ThinCapRules(caption_language=given.captions)
