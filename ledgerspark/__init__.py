"""Bookkeeping jobs on Apache Spark: posting export, settlement report and thin-capitalisation report."""

from ledgerspark.session import build_session
from ledgerspark.sources.books import Books
from ledgerspark.sources.tables import Table

__all__ = ["Books", "Table", "build_session"]
