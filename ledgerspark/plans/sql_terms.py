"""SQL expression builders for the DuckDB reference queries that tests compare Spark results against.

DuckDB uses floating point for decimal division and fractional JSON numbers. To avoid losing precision, the
queries compute in integer cents and quote fractional numbers before parsing a document.
"""

from ledgerspark.sources.schemas import INT, TEXT, DocumentFormat, to_column_name


def normalize_text(text: str) -> str:
    """Lowercase a string and strip trailing spaces."""
    return f"lower(rtrim({text}, ' '))"


def has_text(text: str) -> str:
    """Check that a string is not null, empty or all spaces."""
    return f"(coalesce(rtrim({text}, ' '), '') <> '')"


def month(timestamp: str) -> str:
    """Truncate a timestamp to the first day of its month."""
    return f"date_trunc('month', {timestamp})::DATE"


def total(amount: str, condition: str = "true") -> str:
    """Sum `amount` over rows matching `condition`, returning 0 instead of null."""
    return f"coalesce(sum({amount}) FILTER ({condition}), 0)::DECIMAL(38,2)"


def cents(amount: str) -> str:
    """Convert a monetary amount to integer cents."""
    return f"(({amount})::DECIMAL(34,2) * 100)::HUGEINT"


def from_units(units: str, precision: int = 18, scale: int = 2) -> str:
    """Convert an unscaled integer (cents by default) to a decimal with the given precision and scale."""
    return f"(({units})::DECIMAL(38,0) * 0.{'1'.zfill(scale)})::DECIMAL({precision},{scale})"


def divide(dividend: str, divisor: str) -> str:
    """Divide two integers, rounding half away from zero. The result is null if the divisor is zero."""
    return f"(sign({dividend}) * sign({divisor}) * ((2 * abs({dividend}) + abs({divisor})) // nullif(2 * abs({divisor}), 0)))"


def rate(home_amount: str, foreign_amount: str) -> str:
    """Compute the absolute ratio of two monetary amounts to 4 decimal places."""
    return from_units(
        f"abs({divide(f'{cents(home_amount)} * 10000', cents(foreign_amount))})",
        scale=4,
    )


def parse_date_prefix(text: str) -> str:
    """Parse the first ten characters as an ISO date, returning null if invalid."""
    return rf"CASE WHEN regexp_matches({text}, '^\d{{4}}-\d\d-\d\d') THEN try_cast(left({text}, 10) AS DATE) END"


def json_object(members: dict[str, tuple[str, bool]]) -> str:
    """Serialize a mapping of keys to `(value, is_text)` pairs as a JSON object, omitting nulls."""
    member_exprs = [
        f"""'"{key}":' || {f"to_json({value})" if is_text else value}::VARCHAR"""
        for key, (value, is_text) in members.items()
    ]
    return f"'{{' || concat_ws(',', {', '.join(member_exprs)}) || '}}'"


def parse_json_documents(doc_format: DocumentFormat, exact: bool = True) -> str:
    """Build a subquery that adds an `elements` list to the source table, null for blank or malformed documents."""
    marked = r"""regexp_replace(data_json, '("(?:[^"\\]|\\.)*")|(-?\d+\.\d+)', '\1' || chr(1) || '\2' || chr(2), 'g')"""
    quoted = f"""translate(replace({marked}, chr(1) || chr(2), ''), chr(1) || chr(2), '""')"""
    json_expr = quoted if exact else "data_json"
    object_elements = (
        f"[{json_expr}::JSON]"
        if doc_format.object_is_element
        else f"json_extract({json_expr}, '$.*')"
    )
    return f"""(
        SELECT *, CASE WHEN json_valid(data_json) THEN CASE json_type(data_json)
            WHEN 'ARRAY' THEN json_extract({json_expr}, '$[*]') WHEN 'OBJECT' THEN {object_elements} END END AS elements
        FROM {doc_format.table})"""


def elements(doc_format: DocumentFormat) -> str:
    """Build a subquery with one row per JSON element, including source columns, typed fields and `is_good`."""
    scalar_exprs = []
    typed_exprs = []
    validity_checks = ["json_type(element) = 'OBJECT'"]
    for index, (key, dtype) in enumerate(doc_format.fields.items(), start=1):
        is_scalar = f"json_type(found[{index}]) NOT IN ('ARRAY', 'OBJECT')"
        scalar_exprs.append(
            f"CASE WHEN {is_scalar} THEN found[{index}] ->> '$' END AS text_{index}"
        )
        if dtype == TEXT:
            typed_exprs.append(f"text_{index} AS {to_column_name(key)}")
            continue
        pattern = r"-?\d+" if dtype == INT else r"-?\d+(\.\d+)?"
        cast_expr = f"CASE WHEN regexp_full_match(text_{index}, '{pattern}') THEN try_cast(text_{index} AS {dtype}) END"
        typed_exprs.append(f"{cast_expr} AS {to_column_name(key)}")
        validity_checks.append(f"(text_{index} IS NULL OR {cast_expr} IS NOT NULL)")
    json_paths = ", ".join(f"'$.{key}'" for key in doc_format.fields)
    return f"""(
        SELECT *, {", ".join(typed_exprs)}, coalesce({" AND ".join(validity_checks)}, false) AS is_good
        FROM (SELECT *, {", ".join(scalar_exprs)}
              FROM (SELECT *, json_extract(element, [{json_paths}]) AS found
                    FROM (SELECT * EXCLUDE (data_json, elements), unnest(elements) AS element
                          FROM {parse_json_documents(doc_format)}))))"""
