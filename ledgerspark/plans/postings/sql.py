"""DuckDB SQL equivalents of the posting queries, using plain outer joins and integer-cent arithmetic."""

from ledgerspark.plans.postings.checks import LOOKUP_KINDS
from ledgerspark.plans.postings.combinations import LOOKUP_VALUES
from ledgerspark.plans.postings.export import EXPORT_COLUMNS
from ledgerspark.plans.sql_terms import (
    cents,
    divide,
    normalize_text,
    from_units,
    has_text,
    month,
    rate,
    total,
)

_FULL_SHARE_UNITS = f"{10**20}::HUGEINT"


def _allocate(amount: str) -> str:
    millionths = divide(
        f"{cents(amount)} * coalesce(share_units, {_FULL_SHARE_UNITS})", str(10**16)
    )
    return divide(millionths, "10000")


_LOOKUPS = ", ".join(
    f"(SELECT {value} FROM lookups WHERE kind = '{kind}' AND lookup_id = {kind}_id) AS {kind}"
    for kind, value in LOOKUP_VALUES.items()
)

_POSTING_CTES = f"""
WITH totalled AS (
    SELECT bank_statement_detail_id AS line_id, * EXCLUDE (bank_statement_detail_id),
           CASE WHEN line_id IS NOT NULL THEN sum(position_amount) OVER (PARTITION BY line_id) END AS document_amount
    FROM dimensions_controlling),
shares AS (
    SELECT *, {divide(f"{cents('position_amount')} * {_FULL_SHARE_UNITS}", cents("document_amount"))} AS share_units
    FROM totalled),
joined AS (
    SELECT l.bank_statement_detail_id AS line_id, l.payment_date, l.description AS bank_description, l.account_number,
           l.amount AS bank_amount, l.original_currency_amount, l.original_currency AS bank_currency,
           s.* EXCLUDE (line_id), k.* EXCLUDE (external_id),
           a.* EXCLUDE (bank_statement_detail_id)
               RENAME (original_currency AS noted_currency, document_number AS noted_document,
                   vat_date AS noted_vat_date)
    FROM bank_statement_details l
    LEFT JOIN shares s ON s.line_id = l.bank_statement_detail_id
    LEFT JOIN dimensions_accountant a ON a.bank_statement_detail_id = l.bank_statement_detail_id
    LEFT JOIN dimensions_key_account k ON k.external_id = l.external_id),
resolved AS (SELECT *, {_LOOKUPS} FROM joined),
combinations AS (
    SELECT *, coalesce({normalize_text("expenditure_type")}, '') AS purpose,
           if({has_text("noted_document")}, noted_document, number_of_document) AS document_number,
           concat(left(document_number, 26), ' ', line_id) AS supplementary_number,
           coalesce(invoice_issue_date, payment_date) AS document_date,
           if(purpose = 'sluzbowy' AND creditor IS NOT NULL, 'Kontrahent', 'Pracownik') AS party_class,
           if(party_class = 'Kontrahent', creditor::VARCHAR, account_number) AS party_code,
           if(purpose = 'sluzbowy', account_number, NULL) AS employee_tag,
           if(length(rtrim(bank_description, ' ')) > 60, left(bank_description, 60),
               bank_description) AS payment_description,
           CASE WHEN {has_text("posting_description")} THEN posting_description
                WHEN {has_text("comment_text")} THEN comment_text
                ELSE coalesce(payment_description, comment_text) END AS full_description,
           left(full_description, 80) AS description,
           (document_date::DATE - DATE '1900-01-01' + (hour(document_date) >= 12)::INT)::INT AS day_serial,
           concat(document_number, supplementary_number, party_code, day_serial) AS document_key,
           project_name AS project, comment_text AS comment, if(is_reinvoiced, 'true', 'false') AS reinvoiced,
           if({normalize_text("listed_type")} = 'brak wyboru', NULL, listed_type) AS vehicle_type,
           coalesce(vehicle_plate_number, vehicle) AS vehicle_plate, number_of_people AS people
    FROM (SELECT * RENAME (vehicle_type AS listed_type) FROM resolved)),
bases AS (
    SELECT *, coalesce(amount_in_original_currency, original_currency_amount) AS paid_base,
           if({normalize_text("coalesce(noted_currency, bank_currency)")} <> 'pln',
              coalesce(amount_in_pln, bank_amount, paid_base), paid_base) AS book_base,
           coalesce(amount_in_pln, document_amount, bank_amount) AS vat_base,
           CASE {normalize_text("vat_rate")} WHEN '23%' THEN 23 WHEN '8%' THEN 8 WHEN '5%' THEN 5 END AS vat_percent
    FROM combinations WHERE document_amount IS DISTINCT FROM 0),
allocated AS (
    SELECT *, {from_units(_allocate("paid_base"))} AS payment_amount,
           if(amount_in_original_currency IS NULL, bank_currency, noted_currency) AS payment_currency,
           {from_units(_allocate("book_base"))} AS book_amount, {_allocate("vat_base")} AS gross_cents
    FROM bases),
taxed AS (
    SELECT *, coalesce(exchange_rate, {rate("book_amount", "payment_amount")}) AS fx_rate,
           {from_units(f"if(vat_percent IS NULL, 0, {divide('gross_cents * vat_percent', '100 + vat_percent')})")}
               AS vat,
           (book_amount - vat)::DECIMAL(18,2) AS net,
           purpose <> 'prywatny' AND vat_rate IS NOT NULL AS registered
    FROM allocated),
priced AS (
    SELECT *, if(registered, coalesce(noted_vat_date, payment_date), NULL) AS vat_date,
           if(registered AND net IS NOT NULL, 'ElemEwidencjiVATZakup', NULL) AS vat_class,
           if(registered, vat_rate, NULL) AS vat_rate_code,
           if(registered, net, NULL) AS vat_net, if(registered, vat, NULL) AS vat_amount,
           if(vat_class IS NULL, NULL, 'Usługi') AS vat_kind, if(vat_class IS NULL, NULL, 'Tak') AS vat_deductible,
           if(bank_description IS NULL, NULL, if(book_amount > 0, 'Zobowiazanie', 'Naleznosc')) AS payment_class,
           if(bank_description IS NULL, NULL, 'Przelew') AS payment_method,
           if(bank_description IS NULL, NULL, document_date) AS payment_due_date,
           if({normalize_text("payment_currency")} = 'pln', abs(payment_amount)::VARCHAR,
              coalesce(replace(abs(payment_amount)::VARCHAR, '.', ','), '') || payment_currency) AS payment_amount_text,
           replace(abs(book_amount)::VARCHAR, '.', ',') AS book_amount_text
    FROM taxed),
postings AS (
    SELECT *, CASE WHEN purpose <> 'sluzbowy' THEN '100-01'
                   WHEN branch = 'cost' THEN cost_account ELSE deferred_account END AS account,
           if(net > 0, 'wn', 'ma') AS side, abs(net) AS amount, abs(net) AS additional_amount,
           'ZakupEwidencja' AS record_class, 'ElementOpisuEwidencji' AS analytic_class,
           payment_date AS record_date, payment_date AS receipt_date, document_date AS operation_date,
           description AS analytic_description, {month("payment_date")} AS record_month
    FROM priced, (VALUES ('deferred'), ('cost')) branches(branch)
    WHERE if(branch = 'cost', deferred_account IS NULL OR purpose = 'prywatne', deferred_account IS NOT NULL)),
deferred AS (
    SELECT *, if(expense_date IS NULL, NULL, greatest(expense_date, payment_date)) AS release_date
    FROM postings WHERE branch = 'deferred' AND purpose = 'sluzbowy' AND net IS NOT NULL AND payment_date IS NOT NULL)
"""

_VAT_BLOCK = (
    "vat_date, vat_class, vat_rate_code, vat_net, vat_amount, vat_kind, vat_deductible"
)
_PAYMENT_BLOCK = "payment_class, payment_method, payment_due_date, payment_amount_text, book_amount_text"

BANK_POSTING_EXPORT = (
    f"{_POSTING_CTES} SELECT {', '.join(EXPORT_COLUMNS)} FROM postings"
)

SPLIT_SHARES = f"{_POSTING_CTES} SELECT * EXCLUDE (share_units), {from_units('share_units', 38, 20)} AS share FROM shares"

ALLOCATED_AMOUNTS = f"""{_POSTING_CTES}
SELECT line_id, position_amount, payment_amount, payment_currency, book_amount, fx_rate FROM priced"""

VAT_REGISTER_ENTRIES = (
    f"{_POSTING_CTES} SELECT line_id, book_amount, vat, net, {_VAT_BLOCK} FROM priced"
)

ROUTED_POSTINGS = f"{_POSTING_CTES} SELECT line_id, branch, account, side, book_amount, net, amount FROM postings"

POSTING_HEADERS = f"""{_POSTING_CTES}
SELECT line_id, document_number, supplementary_number, document_date, party_class, party_code, employee_tag,
       description, document_key
FROM combinations"""

POSTING_PAYMENT_FIELDS = (
    f"{_POSTING_CTES} SELECT line_id, payment_description, {_PAYMENT_BLOCK} FROM priced"
)

POSTING_DIMENSIONS = f"""{_POSTING_CTES}
SELECT line_id, cost_account, deferred_account, expenditure_type, creditor AS creditor_number,
       cost_center, project, country, customer, comment, reinvoiced, vehicle_type, vehicle_plate, people
FROM combinations"""

_EMPTY_ON_RELEASE = (
    f"employee_tag, fx_rate, payment_description, {_PAYMENT_BLOCK}, {_VAT_BLOCK}".split(
        ", "
    )
)

DEFERRED_SECOND_POSTINGS = f"""{_POSTING_CTES}
SELECT {", ".join(EXPORT_COLUMNS)}, if(cost_account IS NULL, 'no_cost_account', NULL) AS problem FROM (
    SELECT * REPLACE (
        if(to_cost, cost_account, deferred_account) AS account,
        if(to_cost = (net > 0), 'wn', 'ma') AS side,
        release_date AS document_date, release_date AS record_date,
        release_date AS receipt_date, release_date AS operation_date,
        'Pracownik' AS party_class, account_number AS party_code,
        supplementary_number || '/RMK' AS supplementary_number,
        concat(document_number, supplementary_number, '/RMK', account_number,
               (release_date + INTERVAL 12 HOUR)::DATE - DATE '1900-01-01') AS document_key,
        {", ".join(f"if(false, {name}, NULL) AS {name}" for name in _EMPTY_ON_RELEASE)})
    FROM deferred, (VALUES (true), (false)) legs(to_cost) WHERE release_date IS NOT NULL)"""

POSTING_UPLOAD_FILES = f"""{_POSTING_CTES}
SELECT coalesce(strftime(record_date, '%Y-%m'), 'undated') AS period, count(*) AS posting_count,
       count(DISTINCT line_id) AS line_count, {total("amount", "side = 'wn'")} AS debit_total,
       {total("amount", "side = 'ma'")} AS credit_total, count(description) AS description_count,
       coalesce(sum(length(description)), 0)::BIGINT AS description_chars
FROM postings GROUP BY ALL"""

_UNKNOWN_LOOKUPS = " UNION ALL ".join(
    f"""SELECT '{table}', 'unknown_{kind}', {kind}_id, count(*) FROM {table} WHERE {kind}_id IS NOT NULL
        AND {kind}_id NOT IN (SELECT lookup_id FROM lookups WHERE kind = '{kind}') GROUP BY {kind}_id"""
    for table, kinds in LOOKUP_KINDS.items()
    for kind in kinds
)
_ORPHANS = " UNION ALL ".join(
    f"""SELECT '{table}', 'orphan', {key}, count(*) FROM {table}
        ANTI JOIN bank_statement_details USING ({key}) GROUP BY {key}"""
    for table, key in [
        ("dimensions_controlling", "bank_statement_detail_id"),
        ("dimensions_accountant", "bank_statement_detail_id"),
        ("dimensions_key_account", "external_id"),
    ]
)
_DUPLICATES = " UNION ALL ".join(
    f"SELECT '{table}', 'repeated', {key}, count(*) FROM {table} GROUP BY {key} HAVING count({key}) > 1"
    for table, key in [
        ("bank_statement_details", "external_id"),
        ("dimensions_accountant", "bank_statement_detail_id"),
        ("dimensions_key_account", "external_id"),
    ]
)

POSTING_INPUT_CHECKS = f"""
SELECT 'dimensions_controlling' AS source_table, 'zero_total' AS problem, bank_statement_detail_id AS ref_id,
       count(*) AS row_count
FROM dimensions_controlling WHERE ref_id IS NOT NULL GROUP BY ref_id HAVING sum(position_amount) = 0
UNION ALL {_ORPHANS} UNION ALL {_DUPLICATES} UNION ALL {_UNKNOWN_LOOKUPS}"""

POSTING_RECONCILIATION = f"""{_POSTING_CTES},
per_line AS (
    SELECT l.bank_statement_detail_id AS line_id, l.amount AS bank_amount, count(p.line_id) AS posting_count,
           sum(p.book_amount) AS posted_amount, sum(p.book_amount) - l.amount AS gap
    FROM bank_statement_details l LEFT JOIN postings p ON p.line_id = l.bank_statement_detail_id GROUP BY 1, 2)
SELECT *, CASE WHEN posting_count = 0 THEN 'quarantined'
               WHEN posting_count > 1 AND posting_count > (SELECT count(*) FROM shares s WHERE s.line_id = p.line_id)
                   THEN 'multiplied'
               WHEN gap IS NULL THEN 'unknown' WHEN gap = 0 THEN 'exact'
               WHEN abs({cents("gap")}) <= posting_count THEN 'rounding' ELSE 'different' END AS outcome
FROM per_line p"""

BALANCED_ALLOCATION = f"""{_POSTING_CTES},
quotas AS (
    SELECT line_id, cost_account_id, position_amount, {cents("amount")} AS whole,
           abs({cents("document_amount")}) AS bottom,
           whole * {cents("position_amount")} * sign(document_amount) AS top, (top % bottom + bottom) % bottom AS rest,
           (top - rest) // bottom AS floored
    FROM shares JOIN bank_statement_details ON line_id = bank_statement_detail_id
    WHERE position_amount IS NOT NULL AND amount IS NOT NULL AND document_amount <> 0),
placed AS (
    SELECT *, whole - sum(floored) OVER (PARTITION BY line_id) AS spare, row_number() OVER (
        PARTITION BY line_id ORDER BY rest DESC, position_amount DESC, cost_account_id NULLS FIRST) AS place
    FROM quotas)
SELECT line_id, cost_account_id, position_amount, {from_units("floored + (place <= spare)::INT", 38)} AS allocated
FROM placed"""

PURCHASE_DOCUMENTS = f"""{_POSTING_CTES}
SELECT line_id, document_key, sum(n)::BIGINT AS posting_count, sum(net) AS net_total, sum(vat) AS vat_total,
       list({{'account': account, 'net': net}} ORDER BY account NULLS FIRST) AS entries
FROM (SELECT line_id, document_key, account, count(*) AS n, {total("net")} AS net, {total("vat_amount")} AS vat
      FROM postings GROUP BY 1, 2, 3)
GROUP BY ALL"""

VAT_REGISTER_MONTHLY = f"""{_POSTING_CTES}
SELECT {month("vat_date")} AS vat_month, {normalize_text("vat_rate_code")} AS rate_code, count(*) AS posting_count,
       count(DISTINCT line_id) AS line_count, {total("vat_net")} AS net_total, {total("vat_amount")} AS vat_total,
       net_total + vat_total AS gross_total
FROM postings WHERE vat_rate_code IS NOT NULL AND vat_date IS NOT NULL GROUP BY 1, 2"""

ACCOUNT_TURNOVER_LEDGER = f"""{_POSTING_CTES},
months AS (
    SELECT coalesce({normalize_text("account")}, '') AS account, record_month, count(*) AS posting_count,
           {total("amount", "side = 'wn'")} AS debit, {total("amount", "side = 'ma'")} AS credit
    FROM postings WHERE record_date IS NOT NULL GROUP BY 1, 2)
SELECT m.account, m.record_month, m.posting_count,
       {total("e.debit - e.credit", "e.record_month < m.record_month")} AS opening_balance, m.debit, m.credit,
       {total("e.debit - e.credit")} AS closing_balance
FROM months m JOIN months e ON e.account = m.account AND e.record_month <= m.record_month GROUP BY ALL"""

COST_DIMENSION_TOTALS = f"""{_POSTING_CTES}
SELECT grouping(cost_center, country, record_month)::INT AS total_level, cost_center, country, record_month,
       count(*) AS posting_count, {total("net")} AS net_total
FROM postings WHERE purpose = 'sluzbowy' GROUP BY CUBE (cost_center, country, record_month) HAVING count(*) > 0"""

REINVOICE_TOTALS = f"""{_POSTING_CTES}
SELECT customer, coalesce({normalize_text("project")}, '') AS project, record_month, count(DISTINCT line_id) AS line_count,
       {total("net")} AS net_total, {total("vat_amount")} AS vat_total
FROM postings WHERE reinvoiced = 'true' AND customer IS NOT NULL AND record_date IS NOT NULL GROUP BY 1, 2, 3"""

VEHICLE_COSTS = f"""{_POSTING_CTES}
SELECT regexp_replace(lower(vehicle_plate), '[ -]', '', 'g') AS plate, year(record_date)::INT AS record_year,
       count(DISTINCT line_id) AS line_count,
       {", ".join(f"{total('net', f'quarter(record_date) = {quarter}')} AS q{quarter}" for quarter in range(1, 5))},
       {total("net")} AS net_total
FROM postings WHERE record_date IS NOT NULL AND plate <> '' GROUP BY 1, 2"""

DEFERRED_COST_SCHEDULE = f"""{_POSTING_CTES},
costs AS (
    SELECT {normalize_text("account")} AS account, record_month, {month("release_date")} AS release_month, sum(net) AS net
    FROM deferred GROUP BY 1, 2, 3),
calendar AS (
    SELECT account, unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH))::DATE AS schedule_month
    FROM (SELECT account, min(record_month) AS first_month, max(coalesce(release_month, record_month)) AS last_month
          FROM costs GROUP BY 1))
SELECT account, schedule_month, {total("net", "record_month = schedule_month")} AS added,
       {total("net", "release_month = schedule_month")} AS released,
       {total("net", "record_month <= schedule_month AND coalesce(release_month > schedule_month, true)")}
           AS closing_balance
FROM calendar JOIN costs USING (account) GROUP BY 1, 2"""

# Queries for the individual export rules. Rules that do not depend on splits run against an empty splits table.

_UNSPLIT_CTES = _POSTING_CTES.replace(
    "FROM dimensions_controlling", "FROM dimensions_controlling WHERE false"
)

SCAN_COLUMNS = """
SELECT bank_statement_detail_id AS line_id, payment_date, amount, original_currency_amount
FROM bank_statement_details"""

JOIN_ANNOTATIONS = f"""{_POSTING_CTES}
SELECT line_id, cost_account_id, position_amount, dimension_accountant_id, expenditure_type_id FROM joined"""

JOIN_STAR_LOOKUPS = (
    f"{_POSTING_CTES} SELECT line_id, {', '.join(LOOKUP_VALUES)} FROM resolved"
)

AGG_DOCUMENT_TOTAL = f"{_POSTING_CTES} SELECT DISTINCT line_id, document_amount FROM totalled WHERE line_id IS NOT NULL"

SHARE_OF_TOTAL = f"""{_POSTING_CTES}
SELECT line_id, position_amount, {from_units(f"coalesce(share_units, {_FULL_SHARE_UNITS})", 38, 20)} AS share FROM bases"""

COMPARE_COLLATED = f"""{_UNSPLIT_CTES}
SELECT line_id, noted_currency, bank_currency,
       rtrim(noted_currency, ' ') COLLATE NOCASE = rtrim(bank_currency, ' ') AS same_currency
FROM joined"""

ALLOCATE_PAYMENT = f"""{_POSTING_CTES}
SELECT line_id, amount_in_original_currency, original_currency_amount, payment_amount, payment_currency FROM priced"""

BOOK_AMOUNT = f"""{_POSTING_CTES}
SELECT line_id, noted_currency, bank_currency, amount_in_pln, bank_amount, book_amount FROM priced"""

IMPLIED_FX_RATE = f"{_POSTING_CTES} SELECT line_id, exchange_rate, book_amount, payment_amount, fx_rate FROM priced"

MONEY_ROUND = f"""
SELECT dimension_accountant_id,
       round(amount_in_original_currency::DECIMAL(30,2) * exchange_rate, 2)::DECIMAL(18,2) AS pln_at_stated_rate,
       {rate("amount_in_pln", "amount_in_original_currency")} AS rate_of_stated_amounts
FROM dimensions_accountant"""

MATH_ARITHMETIC = f"""
SELECT line_id, document_amount - amount AS gap, amount - document_amount AS correction,
       greatest(gap, correction) AS size,
       (size - floor(size))::DECIMAL(3,2) AS odd_cents
FROM ({AGG_DOCUMENT_TOTAL}) JOIN bank_statement_details ON line_id = bank_statement_detail_id"""

VAT_FROM_GROSS = f"{_POSTING_CTES} SELECT line_id, vat_rate, amount_in_pln, document_amount, bank_amount, vat FROM priced"

NET_AMOUNT = f"{_POSTING_CTES} SELECT line_id, book_amount, vat, net FROM priced"

ROUTE_POSTINGS = f"""{_POSTING_CTES}
SELECT line_id, expenditure_type, deferred_account, 'deferred' AS branch FROM combinations
WHERE deferred_account IS NOT NULL
UNION ALL SELECT line_id, expenditure_type, deferred_account, 'cost' FROM combinations
WHERE deferred_account IS NULL OR purpose = 'prywatne'"""

UNION_POSTINGS = f"""{_POSTING_CTES}
SELECT line_id, branch, count(*) AS posting_count, sum(book_amount) AS book_total FROM postings GROUP BY ALL"""

POSTING_ACCOUNT = f"""{_POSTING_CTES}
SELECT line_id, branch, expenditure_type, deferred_account, cost_account, account FROM postings"""

DEBIT_CREDIT_SIDE = f"{_POSTING_CTES} SELECT line_id, net, side, amount FROM postings"

VAT_REGISTER_BLOCK = f"{_POSTING_CTES} SELECT line_id, expenditure_type, vat_rate, {_VAT_BLOCK} FROM postings"

PAYMENT_BLOCK = f"""{_POSTING_CTES}
SELECT line_id, payment_amount, book_amount, payment_description, {_PAYMENT_BLOCK} FROM postings"""

RESOLVE_PARTY = f"""{_UNSPLIT_CTES}
SELECT line_id, expenditure_type, creditor, account_number, party_class, party_code, employee_tag FROM combinations"""

TEXT_FIRST_NONBLANK = f"""{_UNSPLIT_CTES}
SELECT line_id, noted_document, number_of_document, document_number FROM combinations"""

TEXT_CONCAT = f"{_UNSPLIT_CTES} SELECT line_id, document_number, supplementary_number FROM combinations"

POSTING_KEY = f"""{_UNSPLIT_CTES}
SELECT line_id, document_number, supplementary_number, party_code, document_date, document_key FROM combinations"""

DATE_FALLBACK = f"""{_UNSPLIT_CTES}
SELECT line_id, payment_date, document_date, coalesce(noted_vat_date, payment_date) AS vat_date FROM combinations"""

DATE_DAY_SERIAL = """
SELECT bank_statement_detail_id AS line_id, payment_date,
       floor(date_diff('second', TIMESTAMP '1900-01-01', payment_date) / 86400 + 0.5)::INT AS day_serial
FROM bank_statement_details"""

TEXT_TRUNCATE = f"""{_UNSPLIT_CTES}
SELECT line_id, bank_description, payment_description, posting_description,
       posting_description[:80] AS fitted_posting_description
FROM combinations"""

TEXT_DECIMAL_COMMA = """
SELECT bank_statement_detail_id AS line_id, amount, ltrim(amount::VARCHAR, '-') AS with_point,
       translate(with_point, '.', ',') AS with_comma
FROM bank_statement_details"""

NULL_FALLBACK = """
SELECT k.external_id, vehicle_plate_number, lookup_text AS vehicle,
       ifnull(vehicle_plate_number, vehicle) AS vehicle_plate
FROM dimensions_key_account k LEFT JOIN lookups ON kind = 'vehicle' AND lookup_id = vehicle_id"""

NULL_SENTINEL = f"""
SELECT k.external_id, vehicle_type_id, lookup_text AS vehicle_type
FROM dimensions_key_account k
LEFT JOIN lookups ON kind = 'vehicle_type' AND lookup_id = vehicle_type_id AND {normalize_text("lookup_text")} <> 'brak wyboru'"""

FLAG_TO_TEXT = """
SELECT external_id, is_reinvoiced, (is_reinvoiced IS TRUE)::VARCHAR AS reinvoiced FROM dimensions_key_account"""

PROJECT_CONSTANTS = f"""{_POSTING_CTES}
SELECT line_id, record_class, analytic_class, record_date, receipt_date, operation_date, additional_amount,
       analytic_description
FROM postings"""

SORT_POSTINGS = f"""{_POSTING_CTES}
SELECT line_id, document_date, account, amount, rank() OVER (ORDER BY line_id, document_date NULLS FIRST) AS place
FROM postings"""
