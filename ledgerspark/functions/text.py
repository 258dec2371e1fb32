"""String expressions using the accounting data's collation: ignore case and trailing spaces, but not accents."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column | str) -> Column:
    """Lowercase text and trim trailing spaces for comparison and grouping."""
    return F.lower(F.rtrim(text))


def normalize_label(label: str) -> str:
    """Normalize a Python string the same way as `normalize_text`."""
    return label.rstrip(" ").lower()


def empty_if_null(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def has_text(text: Column | str) -> Column:
    """Check that the text is not blank (null, empty or only spaces)."""
    return F.isnotnull(text) & (F.rtrim(text) != "")


def null_if_blank(text: Column | str) -> Column:
    """Replace blank text with null, leaving other values unchanged."""
    return F.when(has_text(text), F.col(text) if isinstance(text, str) else text)


def matches_label(text: Column | str, *labels: str) -> Column:
    """Check whether the text matches any label after normalization. Never null, so it is safe to negate."""
    return (
        normalize_text(text)
        .isin([normalize_label(label) for label in labels])
        .eqNullSafe(True)
    )


def null_if_label(col_name: str, label: str) -> Column:
    """Replace a placeholder label such as "none chosen" with null."""
    return F.when(~matches_label(col_name, label), F.col(col_name))


def first_nonblank(*texts: Column | str) -> Column:
    """Return the first non-blank value, falling back to the last argument even if it is blank."""
    return F.coalesce(*[null_if_blank(text) for text in texts[:-1]], texts[-1])


def concat_values(*values: Column | str) -> Column:
    """Concatenate values without a separator, treating nulls as empty strings."""
    return F.concat_ws("", *values)


def cut(text: Column | str, width: int) -> Column:
    """Truncate text to fit a fixed-width field in the ledger system."""
    return F.substring(text, 1, width)


def truncate_if_longer(col_name: str, width: int) -> Column:
    """Truncate like `cut`, but leave the value unchanged if only trailing spaces exceed the width."""
    return F.when(F.length(F.rtrim(col_name)) > width, cut(col_name, width)).otherwise(
        F.col(col_name)
    )


def format_flag(flag: Column | str) -> Column:
    """Format a boolean as 'true' or 'false', treating null as false."""
    return F.coalesce(flag, F.lit(False)).cast("string")
