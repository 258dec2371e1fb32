"""Parse JSON documents stored as strings into typed rows.

Each document is parsed once as a variant. Unlike Spark's other JSON readers, this preserves all 18 digits of an amount
and does not coerce values such as "1,50". The few documents that fail fall back to a parser without size limits
(`flat_json`) before being marked as malformed. Invalid data is tagged with a rejection reason instead of raising.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerspark.operators import flat_json
from ledgerspark.operators.layout import repartition_small_input
from ledgerspark.sources.schemas import INT, TEXT, DocumentFormat, to_column_name

BROKEN_DOCUMENT = "broken_document"
NOT_AN_OBJECT = "not_an_object"
UNREADABLE_NUMBER = "unreadable_number"

# The parser ignores trailing content after a complete value. To detect it, parse [document, marker] and
# check that the marker is the second element.
_END_MARKER = "end of the stored document"


class UnreadableInputError(ValueError):
    """Raised when a job in strict mode encounters a malformed document or an invalid element."""


def explode_elements(
    documents: DataFrame, object_is_element: bool = False
) -> DataFrame:
    """Explode `data_json` into one row per element, with the variant `element` and its `element_index`.

    The other columns, which identify the document, are preserved. Blank documents produce no rows. Any other text
    that is not a JSON array or object is malformed and produces one row with a null element and index.
    If an element has duplicate keys, the first value is used.
    """
    passthrough_cols = [name for name in documents.columns if name != "data_json"]
    members_sql = "try_variant_get(_parsed, '$[0]', 'map<string,variant>')"
    wrapped_object_sql = (
        r"IF(data_json RLIKE r'^\s*\{', array(try_variant_get(_parsed, '$[0]')), NULL)"
    )
    object_elements_sql = (
        wrapped_object_sql if object_is_element else f"map_values({members_sql})"
    )
    elements_sql = f"""
        IF(try_variant_get(_parsed, '$[1]', 'string') = '{_END_MARKER}',
           coalesce(try_variant_get(_parsed, '$[0]', 'array<variant>'), {object_elements_sql}), NULL)"""
    raw_elements_sql = flat_json.extract_elements_sql("data_json", object_is_element)
    fallback_sql = (
        f"transform({raw_elements_sql}, entry -> {flat_json.to_variant_sql('entry')})"
    )
    return (
        repartition_small_input(
            documents.filter("rtrim(data_json) <> ''"), *passthrough_cols
        )
        .selectExpr(
            "*",
            f"""try_parse_json(concat('[', data_json, ',"{_END_MARKER}"]')) AS _parsed""",
        )
        .selectExpr(
            *passthrough_cols,
            f"posexplode(coalesce({elements_sql}, {fallback_sql}, array(NULL))) AS (_index, element)",
        )
        .selectExpr(
            *passthrough_cols,
            "IF(element IS NULL, NULL, _index) AS element_index",
            "element",
        )
    )


def read_elements(documents: DataFrame, doc_format: DocumentFormat) -> DataFrame:
    """Return one row per element with the format's fields as typed columns, plus one row per malformed document.

    `reason` is null for valid elements and otherwise describes the error. Missing keys, nulls and nested
    values are read as null.
    """
    elements = explode_elements(documents, doc_format.object_is_element)
    passthrough_cols = [name for name in elements.columns if name != "element"]
    numeric_keys = [
        key for key, data_type in doc_format.fields.items() if data_type != TEXT
    ]
    error_cases = " ".join(
        f"WHEN {_is_unreadable_sql(key)} THEN '{UNREADABLE_NUMBER}: {key}'"
        for key in numeric_keys
    )
    reason = f"""CASE WHEN element IS NULL THEN '{BROKEN_DOCUMENT}'
                      WHEN _texts IS NULL THEN '{NOT_AN_OBJECT}' {error_cases} END"""
    projections = [
        [
            f"{_parse_number_sql(key, doc_format.fields[key])} AS {to_column_name(key)}"
            for key in numeric_keys
        ],
        [
            f"{_extract_text_sql(key)} AS {to_column_name(key)}"
            for key in doc_format.fields
            if key not in numeric_keys
        ],
        [f"{reason} AS reason"],
    ]
    string_fields_ddl = ", ".join(f"{key}: string" for key in doc_format.fields)
    typed = elements.selectExpr(
        "*", f"try_cast(element AS struct<{string_fields_ddl}>) AS _texts"
    )
    # Wrap each projection in a single-row generator. This blocks predicate pushdown, which would parse every number
    # twice, and splits the generated code into separate methods, as a single one is too large for the JVM to compile.
    for columns in filter(None, projections):
        typed = typed.selectExpr("*", f"inline(array(struct({', '.join(columns)})))")
    return typed.selectExpr(*passthrough_cols, "reason", *doc_format.columns)


def good(elements: DataFrame) -> DataFrame:
    """Return the valid rows from `read_elements`."""
    return elements.filter("reason IS NULL").drop("reason", "element_index")


def select_rejects(elements: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Return the malformed documents and invalid elements from `read_elements`, for a quarantine table."""
    return elements.filter("reason IS NOT NULL").select(
        *id_cols, "element_index", "reason"
    )


def raise_on_rejects(rejects: DataFrame) -> None:
    """Raise `UnreadableInputError` with a sample row if there are any rejects."""
    for reject in rejects.take(1):
        raise UnreadableInputError(f"unreadable JSON, for example {reject.asDict()}")


def _variant_type_sql(key: str) -> str:
    return f"schema_of_variant(try_variant_get(element, '$.{key}'))"


def _extract_text_sql(key: str) -> str:
    """Build SQL that extracts a field as a string, or null if it is nested.

    Nested values are cast to JSON strings, so only strings starting with `{` or `[` need a type check.
    """
    looks_nested = f"(startswith(_texts.{key}, '{{') OR startswith(_texts.{key}, '['))"
    return f"IF({looks_nested} AND {_variant_type_sql(key)} <> 'STRING', NULL, _texts.{key})"


def _parse_number_sql(key: str, data_type: str) -> str:
    if data_type == INT:
        # The number 1.0 is cast to the string "1", so only its variant type distinguishes it from an integer.
        is_valid = rf"_texts.{key} RLIKE r'^-?\d+\z' AND {_variant_type_sql(key)} IN ('BIGINT', 'STRING')"
    else:
        # Numbers with more than 38 digits are stored as doubles, which may be formatted in scientific notation.
        is_valid = rf"_texts.{key} RLIKE r'^-?\d+(\.\d+)?\z' OR {_variant_type_sql(key)} = 'DOUBLE'"
        is_valid = f"_texts.{key} IS NOT NULL AND ({is_valid})"
    return f"IF({is_valid}, try_cast(_texts.{key} AS {data_type}), NULL)"


def _is_unreadable_sql(key: str) -> str:
    is_nested = f"endswith({_variant_type_sql(key)}, '>')"
    return f"{to_column_name(key)} IS NULL AND _texts.{key} IS NOT NULL AND NOT {is_nested}"
