"""DuckDB SQL equivalents of the settlement queries."""

from ledgerspark.plans.bank.sql import DAILY_FX_RATES
from ledgerspark.plans.settlements.items import FIELDS, TEXT_FIELDS
from ledgerspark.plans.sql_terms import (
    cents,
    divide,
    elements,
    normalize_text,
    from_units,
    json_object,
    parse_date_prefix,
    total,
)
from ledgerspark.sources.schemas import ITEM_DOCUMENTS, TEXT, to_column_name

_FIELDS = ", ".join(FIELDS)
_NORMALIZED_FIELDS = [
    normalize_text(name) if name in TEXT_FIELDS else name for name in FIELDS
]
_REPORT_ORDER = f"id DESC NULLS LAST, {normalize_text('symbol')} NULLS FIRST"
_ITEM_JSON = json_object(
    {
        key: (to_column_name(key), dtype == TEXT)
        for key, dtype in ITEM_DOCUMENTS.fields.items()
    }
)


def _build_dedup_sql(source: str, partition_keys: str) -> str:
    partition_clause = f"PARTITION BY {partition_keys}, {', '.join(_NORMALIZED_FIELDS)}"
    return f"""(SELECT {partition_keys}, count(*) OVER ({partition_clause}) AS copies, {_FIELDS} FROM {source}
                QUALIFY row_number() OVER ({partition_clause} ORDER BY {", ".join(TEXT_FIELDS)}) = 1)"""


def _build_json_reports_sql(source: str, keys: str, runs_table: str) -> str:
    return f"""
SELECT {keys}, 9 AS report_id, '[' || string_agg(item, ',' ORDER BY {_REPORT_ORDER}, item) || ']' AS data,
       count(item) AS item_count
FROM {runs_table} LEFT JOIN (SELECT *, {_ITEM_JSON} AS item FROM {_build_dedup_sql(source, keys)}) USING ({keys}) GROUP BY {keys}"""


ITEM_CTES = f"""
WITH RECURSIVE items AS MATERIALIZED (
    SELECT report_data_id, tenant_id, report_id, create_date, {_FIELDS}
    FROM {elements(ITEM_DOCUMENTS)} WHERE is_good AND report_id IN (10, 11, 12)),
runs AS (SELECT DISTINCT create_date FROM report_data WHERE report_id IN (10, 11, 12) AND create_date IS NOT NULL),
snapshots AS (
    SELECT DISTINCT tenant_id, create_date FROM report_data
    WHERE report_id IN (10, 11, 12) AND tenant_id IS NOT NULL AND create_date IS NOT NULL),
occurrences AS (FROM items SEMI JOIN snapshots USING (tenant_id, create_date)),
folded AS (
    SELECT tenant_id, create_date, report_id, {", ".join(f"{expr} AS {name}" for expr, name in zip(_NORMALIZED_FIELDS, FIELDS))}
    FROM occurrences),
distinct_items AS (
    SELECT DISTINCT * EXCLUDE (report_id),
           CASE typ_rozrachunku WHEN 'należność' THEN 'receivable' WHEN 'zobowiązanie' THEN 'payable'
                ELSE 'other' END AS item_type
    FROM folded),
latest_items AS (
    FROM distinct_items i
    WHERE create_date = (SELECT max(create_date) FROM snapshots s WHERE s.tenant_id = i.tenant_id))
"""

SETTLEMENT_ITEMS = f"{ITEM_CTES} FROM items"

SETTLEMENT_REPORT = ITEM_CTES + _build_json_reports_sql("items", "create_date", "runs")

SETTLEMENT_REPORT_ROWS = f"""{ITEM_CTES}
SELECT tenant_id, create_date, rank() OVER (PARTITION BY tenant_id, create_date ORDER BY {_REPORT_ORDER}) AS sort_rank,
       copies, {_FIELDS}
FROM {_build_dedup_sql("occurrences", "tenant_id, create_date")}"""

SETTLEMENT_ITEM_MERGE = f"""{ITEM_CTES}
SELECT tenant_id, id AS item_id, min(create_date) OVER (PARTITION BY tenant_id, id) AS first_seen,
       create_date AS last_seen, report_data_id, do_rozliczenia_pln AS outstanding_pln, zwloka AS days_late,
       numer AS invoice_number
FROM occurrences WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tenant_id, id ORDER BY create_date DESC, report_data_id DESC,
    do_rozliczenia_pln DESC NULLS LAST, zwloka DESC NULLS LAST, numer DESC NULLS LAST) = 1"""

_CONFLICTING_FIELDS = ", ".join(
    f"if(count(DISTINCT [{to_column_name(key)}]) > 1, '{key}', NULL)"
    for key in ITEM_DOCUMENTS.fields
)

SETTLEMENT_CONFLICTS = f"""{ITEM_CTES}
SELECT tenant_id, create_date, id AS item_id, count(DISTINCT row({_FIELDS})) AS version_count,
       list(DISTINCT report_id ORDER BY report_id) AS report_ids,
       list_filter([{_CONFLICTING_FIELDS}], lambda name: name IS NOT NULL) AS differing_fields
FROM folded WHERE id IS NOT NULL GROUP BY 1, 2, 3 HAVING version_count >= 2"""

SETTLEMENT_BALANCE_CHECKS = f"""{ITEM_CTES}
SELECT tenant_id, create_date, id AS item_id, check_name,
       CASE check_name WHEN 'outstanding' THEN kwota_faktury::DECIMAL(38,2) - kwota_rozliczona - do_rozliczenia
                       WHEN 'ledger' THEN saldo_rozrachunku::DECIMAL(38,2) - saldo_konta
                       ELSE saldo_rozrachunku::DECIMAL(38,2) - saldo_konta - difference END AS gap
FROM distinct_items, (VALUES ('outstanding'), ('ledger'), ('stated_difference')) checks(check_name) WHERE gap <> 0"""

SETTLEMENT_AGEING = f"""{ITEM_CTES}
SELECT tenant_id, create_date, item_type,
       CASE WHEN zwloka > 90 THEN 'over 90' WHEN zwloka > 60 THEN '61-90' WHEN zwloka > 30 THEN '31-60'
            WHEN zwloka > 0 THEN '1-30' WHEN zwloka <= 0 THEN 'current' ELSE 'unknown' END AS bucket,
       count(*) AS item_count, sum(do_rozliczenia_pln) AS outstanding_pln
FROM distinct_items WHERE do_rozliczenia_pln <> 0 GROUP BY ALL"""

# Multiplying two totals may overflow, so split the outstanding cents into high and low parts.
_ALLOWANCE = f"high // whole * 10000000000 + {divide('(high % whole * 10000000000 + low)', 'whole')}"

RECEIVABLE_LOSS_ALLOWANCE = f"""{ITEM_CTES},
exposures AS (
    SELECT tenant_id, create_date, id, sum(do_rozliczenia_pln) AS amount,
           CASE WHEN max(zwloka) > 90 THEN 'over 90' WHEN max(zwloka) > 60 THEN '61-90'
                WHEN max(zwloka) > 30 THEN '31-60' WHEN max(zwloka) > 0 THEN '1-30' ELSE 'current' END AS bucket
    FROM distinct_items
    WHERE item_type = 'receivable' AND id IS NOT NULL AND zwloka IS NOT NULL AND do_rozliczenia_pln > 0
    GROUP BY 1, 2, 3),
judged AS (
    SELECT *, create_date = (SELECT max(create_date) FROM snapshots s WHERE s.tenant_id = e.tenant_id) AS is_latest,
           bool_or(bucket = 'over 90') OVER (PARTITION BY tenant_id, id ORDER BY create_date DESC) AS is_doubtful
    FROM exposures e),
sums AS (
    SELECT tenant_id, bucket, {total("amount", "is_latest")} AS outstanding_pln,
           {total("amount", "NOT is_latest")} AS observed_pln,
           {total("amount", "is_doubtful AND NOT is_latest")} AS doubtful_pln
    FROM judged GROUP BY 1, 2 HAVING bool_or(is_latest))
SELECT * EXCLUDE (high, low, whole),
       if(whole > 0, {from_units(_ALLOWANCE, 38)}, if(bucket = 'over 90', outstanding_pln, NULL)) AS allowance_pln
FROM (SELECT *, {cents("outstanding_pln")} // 10000000000 * {cents("doubtful_pln")} AS high,
             {cents("outstanding_pln")} % 10000000000 * {cents("doubtful_pln")} AS low, {cents("observed_pln")} AS whole
      FROM sums)"""

COUNTERPARTY_NET_POSITIONS = f"""{ITEM_CTES}
SELECT tenant_id, kontrahent AS counterparty, coalesce(do_rozliczenia_waluta, '') AS currency,
       {total("do_rozliczenia", "item_type = 'receivable'")} AS receivable,
       {total("do_rozliczenia", "item_type = 'payable'")} AS payable,
       receivable - payable AS net, greatest(0, least(receivable, payable))::DECIMAL(38,2) AS set_off
FROM latest_items WHERE item_type <> 'other' AND do_rozliczenia <> 0 AND kontrahent <> '' GROUP BY 1, 2, 3"""

TOP_OVERDUE_DEBTORS = f"""{ITEM_CTES}
SELECT tenant_id, (row_number() OVER (PARTITION BY tenant_id ORDER BY overdue_pln DESC, counterparty))::INT AS place,
       * EXCLUDE (tenant_id), overdue_pln / sum(overdue_pln) OVER (PARTITION BY tenant_id) AS overdue_share
FROM (SELECT tenant_id, kontrahent AS counterparty, sum(do_rozliczenia_pln) AS overdue_pln, count(*) AS item_count,
             max(zwloka) AS max_days_late
      FROM latest_items WHERE item_type = 'receivable' AND zwloka > 0 AND do_rozliczenia_pln > 0 AND kontrahent <> ''
      GROUP BY 1, 2)
QUALIFY place <= 3"""

SETTLEMENT_SNAPSHOT_CHANGES = f"""{ITEM_CTES},
amounts AS (
    SELECT tenant_id, create_date AS stamp, id AS item_id, {total("do_rozliczenia_pln")} AS pln
    FROM distinct_items WHERE id IS NOT NULL GROUP BY ALL),
pairs AS (
    SELECT *, lag(create_date) OVER (PARTITION BY tenant_id ORDER BY create_date) AS previous_date
    FROM snapshots QUALIFY previous_date IS NOT NULL)
SELECT tenant_id, create_date, item_id, previous_date,
       CASE WHEN o.pln IS NULL THEN 'added' WHEN n.pln IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       o.pln AS old_pln, n.pln AS new_pln
FROM (FROM pairs JOIN amounts USING (tenant_id) WHERE stamp = previous_date) o
FULL JOIN (FROM pairs JOIN amounts USING (tenant_id) WHERE stamp = create_date) n
    USING (tenant_id, create_date, previous_date, item_id)
WHERE o.pln IS DISTINCT FROM n.pln"""

COUNTERPARTY_PAYMENT_DELAYS = f"""{ITEM_CTES}
SELECT tenant_id, counterparty, count(*) AS invoice_count, count(*) FILTER (delay > 0) AS late_count,
       avg(delay) AS mean_delay, list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
       max(delay) AS max_delay
FROM (SELECT tenant_id, kontrahent AS counterparty, id,
             max({parse_date_prefix("data_rozliczenia")} - {parse_date_prefix("termin_platnosci")})::INT AS delay
      FROM distinct_items WHERE item_type = 'receivable' AND id IS NOT NULL AND kontrahent <> '' GROUP BY 1, 2, 3)
WHERE delay IS NOT NULL GROUP BY 1, 2"""

COUNTERPARTY_IDENTITIES = f"""{ITEM_CTES},
pairs AS (SELECT DISTINCT tenant_id, symbol, kontrahent AS counterparty FROM folded
WHERE symbol <> '' AND kontrahent <> ''),
links AS (SELECT DISTINCT tenant_id, a.symbol, b.symbol AS other FROM pairs a
JOIN pairs b USING (tenant_id, counterparty)),
reached(tenant_id, symbol, origin) AS (
    SELECT tenant_id, symbol, symbol FROM pairs
    UNION SELECT tenant_id, other, origin FROM reached JOIN links USING (tenant_id, symbol))
SELECT *, count(DISTINCT symbol) OVER same AS symbol_count, count(DISTINCT counterparty) OVER same AS name_count
FROM pairs JOIN (SELECT tenant_id, symbol, min(origin) AS identity_symbol FROM reached GROUP BY 1, 2)
    USING (tenant_id, symbol)
WINDOW same AS (PARTITION BY tenant_id, identity_symbol)"""

SIMILAR_COUNTERPARTY_NAMES = f"""{ITEM_CTES},
trigrams AS (
    SELECT *, count(*) OVER (PARTITION BY tenant_id, name) AS size FROM (
        SELECT DISTINCT tenant_id, name, substring(name, unnest(range(1, length(name) - 1)), 3) AS trigram
        FROM (SELECT DISTINCT tenant_id, kontrahent AS name FROM folded)))
SELECT tenant_id, a.name AS name_a, b.name AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM trigrams a JOIN trigrams b USING (tenant_id, trigram) WHERE a.name < b.name
GROUP BY tenant_id, a.name, b.name, a.size, b.size HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))"""

PAYABLES_BANK_MATCH = f"""{ITEM_CTES},
payables AS (
    SELECT tenant_id, numer AS document, coalesce(waluta_faktury, '') AS currency, {total("kwota_faktury")} AS invoiced
    FROM latest_items WHERE item_type = 'payable' AND numer <> '' GROUP BY ALL),
payments AS (
    SELECT DISTINCT bank_statement_detail_id AS line_id, {normalize_text("document_number")} AS document,
           coalesce({normalize_text("l.original_currency")}, '') AS currency, original_currency_amount
    FROM bank_statement_details l JOIN dimensions_accountant USING (bank_statement_detail_id))
SELECT tenant_id, document, currency, invoiced, count(line_id) AS line_count,
       {total("original_currency_amount")} AS paid,
       if(line_count = 0, 'unmatched', ['short', 'paid', 'over'][sign(paid - invoiced) + 2]) AS outcome
FROM payables LEFT JOIN payments USING (document, currency) GROUP BY 1, 2, 3, 4"""

OPEN_ITEMS_REVALUATION = f"""{ITEM_CTES}
SELECT p.*, rate, round(outstanding * rate, 2)::DECIMAL(38,2) AS revalued_pln,
       revalued_pln - booked_pln AS difference_pln
FROM (SELECT tenant_id, create_date, item_type, do_rozliczenia_waluta AS currency, sum(do_rozliczenia) AS outstanding,
             {total("do_rozliczenia_pln")} AS booked_pln
      FROM distinct_items WHERE item_type <> 'other' AND do_rozliczenia <> 0 AND currency NOT IN ('', 'pln')
      GROUP BY ALL) p
ASOF LEFT JOIN ({DAILY_FX_RATES}) r ON p.currency = r.currency AND create_date::DATE >= rate_date"""

DISTINCT_ROWS = f"{ITEM_CTES} FROM {_build_dedup_sql('items', 'create_date')} WHERE create_date IS NOT NULL"

REPORT_ENVELOPE = ITEM_CTES + _build_json_reports_sql(
    "occurrences", "tenant_id, create_date", "snapshots"
)

SORT_MIXED_DIRECTION = f"""
SELECT create_date, id, symbol, rank() OVER (PARTITION BY create_date ORDER BY {_REPORT_ORDER}) AS place
FROM ({DISTINCT_ROWS})"""
