"""DuckDB SQL equivalents of the document audit queries."""

from ledgerspark.plans.documents.audit import LAYOUTS
from ledgerspark.plans.settlements.items import TEXT_FIELDS
from ledgerspark.plans.sql_terms import elements, has_text, parse_json_documents
from ledgerspark.sources.schemas import (
    BALANCE_DOCUMENTS,
    ITEM_DOCUMENTS,
    MAPPING_DOCUMENTS,
    DocumentFormat,
)


def _audit_filter_sql(layout: DocumentFormat) -> str:
    return "report_id IN (10, 11, 12)" if layout is ITEM_DOCUMENTS else "true"


def _json_type_sql(value: str) -> str:
    return f"""CASE WHEN json_type({value}) = 'VARCHAR' THEN 'string'
        WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(json_type({value})) END"""


JSON_REJECTS = " UNION ALL ".join(
    f"""SELECT '{layout.table}' AS source_table, {layout.id_column} AS row_id, 'bad_elements' AS problem,
               count(*) FILTER (NOT is_good) AS bad_count, count(*) FILTER (is_good) AS good_count
        FROM {elements(layout)} WHERE {_audit_filter_sql(layout)} GROUP BY row_id HAVING bad_count > 0
        UNION ALL SELECT '{layout.table}', {layout.id_column}, 'broken', 0, 0 FROM {parse_json_documents(layout)}
        WHERE {_audit_filter_sql(layout)} AND elements IS NULL AND {has_text("data_json")}"""
    for layout in LAYOUTS
)

JSON_KEY_PROFILE = " UNION ALL ".join(
    f"""SELECT '{layout.table}' AS source_table, json_key, {_json_type_sql("member")} AS json_type, count(*) AS element_count,
               count(DISTINCT row_id) AS document_count, json_key IN {tuple(layout.fields)} AS is_known
        FROM (SELECT row_id, unnest(json_keys(element)) AS json_key, unnest(json_extract(element, '$.*')) AS member
              FROM (SELECT {layout.id_column} AS row_id, unnest(elements) AS element
                    FROM {parse_json_documents(layout, exact=False)} WHERE {_audit_filter_sql(layout)})
              WHERE json_type(element) = 'OBJECT')
        GROUP BY 2, 3"""
    for layout in LAYOUTS
)

JSON_EXPLODE = f"""
SELECT report_data_id, {_json_type_sql("element")} AS json_type, len(json_keys(element))::INT AS key_count
FROM (SELECT report_data_id, unnest(elements) AS element FROM {parse_json_documents(ITEM_DOCUMENTS, exact=False)})"""

JSON_TYPED_ROWS = f"""
SELECT amount_payload_id, {", ".join(BALANCE_DOCUMENTS.columns)} FROM {elements(BALANCE_DOCUMENTS)} WHERE is_good"""

JSON_SCALAR = f"""
SELECT report_data_id, {", ".join(TEXT_FIELDS)} FROM {elements(ITEM_DOCUMENTS)} WHERE {_audit_filter_sql(ITEM_DOCUMENTS)}"""

CAST_STRICT = f"SELECT map_entry_id, report_id, value, is_good AS is_readable FROM {elements(MAPPING_DOCUMENTS)}"

FILTER_JSON_FIELD = f"""
SELECT map_entry_id, report_id, name, value FROM {elements(MAPPING_DOCUMENTS)}
WHERE is_good AND report_id IN (22, 27)"""
