"""SQL builders for element-wise parsing of valid JSON documents that Spark cannot parse as a single variant.

Spark rejects documents that are very large or contain very long strings or numbers, very deep nesting or duplicate
keys. Content nested inside an element's values is never used, so it is stripped first. The result has at most three
levels and can be split into elements with a regular expression.
"""

_NO_LIMIT = 2**31 - 1
_STRICT_JSON_OPTIONS = f"""map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'maxStringLen', '{_NO_LIMIT}', 'maxNumLen', '{_NO_LIMIT}', 'maxNestingDepth', '{_NO_LIMIT}')"""

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_TOKEN_PATTERN = rf'[\[\]{{}}]|(?:{_STRING_PATTERN}|[^"\[\]{{}}]++)++'
_FLAT_VALUE_PATTERN = rf'[\[{{](?:{_STRING_PATTERN}|\[\]|\{{\}}|[^"\[\]{{}}]++)*+[\]}}]|{_STRING_PATTERN}|[^\s,\]}}]++'
_NEXT_ELEMENT_PATTERN = (
    rf"\G\s*+[\[{{,]\s*+(?:{_STRING_PATTERN}\s*+:\s*+)?+({_FLAT_VALUE_PATTERN})"
)


def extract_elements_sql(document: str, object_is_element: bool) -> str:
    """Build SQL that returns the elements as JSON strings with nested values emptied, or null for malformed JSON."""
    if object_is_element:
        elements = rf"IF({document} RLIKE r'^\s*\{{', concat('[', {document}, ']'), {document})"
    else:
        elements = document
    return f"IF({_is_valid_json_sql(document)}, regexp_extract_all({_flatten_json_sql(elements)}, r'{_NEXT_ELEMENT_PATTERN}', 1), NULL)"


def members(element: str) -> str:
    """Build SQL that parses an object into a map, preserving order and duplicate keys. Non-objects yield null."""
    parsed = f"from_json({element}, 'map<string,variant>', {_STRICT_JSON_OPTIONS})"
    size_error = (
        "raise_error('a JSON element holds a value larger than Spark can represent')"
    )
    return f"IF(startswith({element}, '{{'), coalesce({parsed}, {size_error}), NULL)"


def to_variant_sql(element: str) -> str:
    """Build SQL that converts an element to a variant, keeping each key's first value. Non-objects keep only their type."""
    first_values = "map_from_entries(transform(array_distinct(map_keys(found)), key -> struct(key, found[key])))"
    type_cases = " ".join(
        f"WHEN '{literal[0]}' THEN parse_json('{literal}')"
        for literal in ("[]", '""', "true", "false", "null")
    )
    placeholder = f"CASE left({element}, 1) {type_cases} ELSE parse_json('0') END"
    return _let_binding_sql(
        "found",
        members(element),
        f"IF(found IS NULL, {placeholder}, to_variant_object({first_values}))",
    )


def _is_valid_json_sql(document: str) -> str:
    """Build SQL that checks whether a document is a valid JSON array or object.

    The parser validates skipped values of any size. Requiring the end marker immediately after the document rules out
    trailing content.
    """
    schema = "end_of_document boolean, _corrupt_record string"
    wrapped_in_object = (
        f"""concat('{{"document":', {document}, ',"end_of_document":true}}')"""
    )
    wrapped_in_array = (
        f"""concat('{{"document":[', {document}, '],"end_of_document":true}}')"""
    )
    expected = "named_struct('end_of_document', true, '_corrupt_record', string(NULL))"
    checks = [
        f"from_json({wrapped}, '{schema}', {_STRICT_JSON_OPTIONS}) <=> {expected}"
        for wrapped in (wrapped_in_object, wrapped_in_array)
    ]
    return " AND ".join([rf"{document} RLIKE r'^\s*[\[{{]'", *checks])


def _flatten_json_sql(document: str) -> str:
    """Build SQL that empties the arrays and objects nested inside each element.

    The depth after each token is a prefix sum, computed in a logarithmic number of passes by doubling the stride.
    """
    depth_deltas = "transform(tokens, token -> int(token IN ('[', '{')) - int(token IN (']', '}')))"
    prefix_sum_step = "(sums, pass) -> transform(sums, (own, place) -> own + coalesce(get(sums, place - shiftleft(1, pass)), 0))"
    depths = f"aggregate(sequence(0, int(log2(size(tokens)))), {depth_deltas}, {prefix_sum_step})"
    pruned_tokens = f"zip_with(tokens, {depths}, (token, depth) -> IF(depth <= IF(token IN ('[', '{{'), 3, 2), token, ''))"
    return _let_binding_sql(
        "tokens",
        f"regexp_extract_all({document}, r'{_TOKEN_PATTERN}', 0)",
        f"array_join({pruned_tokens}, '')",
    )


def _let_binding_sql(name: str, value: str, body: str) -> str:
    """Build SQL that binds `value` to `name` within `body`, so it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
