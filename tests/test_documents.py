"""Tests for parsing stored JSON documents. The malformed documents are synthetic."""

import pyarrow as pa
import pytest

from ledgerspark.operators.documents import read_elements
from ledgerspark.plans.documents.audit import (
    find_failing_documents,
    quarantine_failing_documents,
    repeated_keys,
)
from ledgerspark.sources.schemas import BALANCE_DOCUMENTS, ITEM_DOCUMENTS
from tests.support import collect_sorted_rows


def read(spark, payloads: list, layout=ITEM_DOCUMENTS):
    documents = pa.table(
        {"number": range(len(payloads)), "data_json": pa.array(payloads, pa.string())}
    )
    return read_elements(spark.createDataFrame(documents), layout)


def parse_field_values(spark, key: str, column: str, values: list[str]) -> list:
    elements = read(spark, [f'[{{"{key}":{value}}}]' for value in values])
    return [
        "bad" if reason else value
        for _, value, reason in collect_sorted_rows(
            elements, "number", column, "reason"
        )
    ]


def test_money_preserves_precision_and_rounds_half_away_from_zero(spark):
    values = [
        "1234567890123456.78",
        "1.005",
        '"-1.005"',
        "0.00000001",
        "100.00",
        "null",
        "[1]",
    ]
    assert parse_field_values(spark, "Saldo", "saldo", values) == [
        "1234567890123456.78",
        "1.01",
        "-1.01",
        "0.00",
        "100.00",
        None,
        None,
    ]


def test_malformed_or_out_of_range_numbers_invalidate_element(spark):
    amounts = ['"1,50"', '""', "true", '" 1"', '"[1]"', "9999999999999999.995"]
    assert set(parse_field_values(spark, "Saldo", "saldo", amounts)) == {"bad"}
    assert set(
        parse_field_values(
            spark, "Id", "id", ["1.0", "1.5", '"1.0"', "2147483648", '""', "false"]
        )
    ) == {"bad"}
    assert parse_field_values(spark, "Id", "id", ["-2147483648", '"007"', "{}"]) == [
        -2147483648,
        7,
        None,
    ]


def test_json_like_strings_are_parsed_as_strings(spark):
    values = ['"[1]"', "[1]", '"{}"', "{}", "12", "true", '"\\u017c\\n"']
    assert parse_field_values(spark, "Opis", "opis", values) == [
        "[1]",
        None,
        "{}",
        None,
        "12",
        "true",
        "ż\n",
    ]


def test_keys_are_case_sensitive(spark):
    assert collect_sorted_rows(
        read(spark, ['[{"id":1,"ID":2,"Symbol":"a","symbol":"b"}]']), "id", "symbol"
    ) == [(None, "a")]


def test_blank_and_empty_documents_have_no_elements(spark):
    assert read(spark, [None, "", "   ", "[]", "{}"]).count() == 0


def test_document_must_be_single_valid_array_or_object(spark):
    payloads = [
        "[",
        "7",
        "null",
        '"x"',
        "\t",
        "[{}] x",
        "[{}],[{}]",
        "[{}]]",
        "[{},]",
        "{'a':1}",
    ]
    payloads += [
        '[{}],"a":1',
        '[{"a":[1 2]}]',
        '[{"a":NaN}]',
        '[{"a":1,"a":2}',
        '["\\x"]',
        "[" * 2000 + "]" * 1999,
    ]
    assert collect_sorted_rows(read(spark, payloads), "number", "reason") == [
        (i, "broken_document") for i in range(len(payloads))
    ]


def test_top_level_object_parses_as_multiple_items_or_single_balance(spark):
    assert collect_sorted_rows(
        read(spark, ['{"a":{"Id":1},"b":5}']), "id", "reason"
    ) == [(None, "not_an_object"), (1, None)]
    assert collect_sorted_rows(
        read(spark, ['\n{"SaldoWn":5}'], BALANCE_DOCUMENTS), "saldo_wn", "reason"
    ) == [("5.00", None)]


def test_long_strings_are_not_truncated(spark):
    assert parse_field_values(spark, "Opis", "opis", ['"' + "ż" * 300_000 + '"']) == [
        "ż" * 300_000
    ]


def test_parses_numbers_with_arbitrary_scale(spark):
    values = [
        "12345678.126" + "0" * 36 + "1",
        "0." + "0" * 39 + "1",
        "-2." + "5" * 2000,
    ]
    assert parse_field_values(spark, "Saldo", "saldo", values) == [
        "12345678.13",
        "0.00",
        "-2.56",
    ]


@pytest.mark.parametrize(
    "brackets, items, chars",
    [("[]", 135, 10**6), ("{}", 135, 10**6), ("[]", 2, 21 * 10**6)],
)
def test_parses_very_large_documents(spark, brackets, items, chars):
    opening, closing = brackets
    key_expr = """concat('"', n, '":')""" if opening == "{" else "''"
    note_expr = f"repeat('x', int({chars} + id))"
    item_expr = f"""concat({key_expr}, '{{"Id":', n, ',"Saldo":9999999999999999.99,"Opis":"', {note_expr}, '"}}')"""
    json_expr = f"concat('{opening}', array_join(transform(sequence(1, {items}), n -> {item_expr}), ','), '{closing}')"
    document = spark.range(1).selectExpr(
        "id AS number", f"explode(array({json_expr})) AS data_json"
    )
    elements = read_elements(document, ITEM_DOCUMENTS)
    assert collect_sorted_rows(
        elements.selectExpr("id", "saldo", "length(opis)", "reason")
    ) == [
        (item_id, "9999999999999999.99", chars, None) for item_id in range(1, items + 1)
    ]


def test_duplicate_keys_and_deep_nesting_do_not_drop_elements(spark, make_books):
    nested = '[{"a":' * 20_000 + '"]}"' + "}]" * 20_000
    payloads = [
        f' [ {{"Id":1}}, {{"Id":2,"x":{nested},"Opis":{nested}}} ,{nested},"]", 7 ,{{ }},{{"Id":3,"Opis":"\\"[,"}}]\n',
        '{"a":{"Id":4,"Id":"x","Opis":null,"Opis":"later"}, "a" : {"Id":5,"x":{"y":1,"y":2}},"b":{"Id":"x","Id":6}}',
    ]
    elements = read(spark, payloads)
    assert collect_sorted_rows(
        elements.filter("reason IS NULL"), "element_index", "id", "opis"
    ) == [
        (0, 1, None),
        (0, 4, None),
        (1, 2, None),
        (1, 5, None),
        (5, None, None),
        (6, 3, '"[,'),
    ]
    assert collect_sorted_rows(
        read(spark, ['{"SaldoWn":5,"x":[{}],"SaldoWn":6}'], BALANCE_DOCUMENTS),
        "saldo_wn",
    ) == [("5.00",)]
    reports = [
        {"report_data_id": i, "report_id": 10, "data_json": payload}
        for i, payload in enumerate(payloads)
    ]
    books = make_books(report_data=reports)
    assert collect_sorted_rows(
        find_failing_documents(books), "problem", "bad_count"
    ) == [("bad_elements", 1), ("bad_elements", 3)]
    assert collect_sorted_rows(repeated_keys(books)) == [
        (1, 2, ["Id", "Opis"], 2, "0.00")
    ]


def test_quarantine_preserves_raw_json(make_books, output):
    payloads = [' [{"Value": "x"}, {"Value": 1}]\n', '[{"Value"', '[{"Value": 1}]']
    books = make_books(
        map_entries=[
            {"map_entry_id": i, "data_json": payload}
            for i, payload in enumerate(payloads)
        ]
    )
    assert collect_sorted_rows(quarantine_failing_documents(books, output)) == [
        ("map_entries", 0, "bad_elements", 1, 1, payloads[0]),
        ("map_entries", 1, "broken", 0, 0, payloads[1]),
    ]
