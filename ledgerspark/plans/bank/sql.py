"""DuckDB SQL equivalents of the bank statement queries."""

from ledgerspark.plans.sql_terms import (
    cents,
    normalize_text,
    has_text,
    month,
    rate,
    total,
)

_LINE_RATES = f"""(
    SELECT bank_statement_detail_id AS line_id, payment_date, {normalize_text("original_currency")} AS currency,
           {rate("amount", "original_currency_amount")} AS rate
    FROM bank_statement_details
    WHERE payment_date IS NOT NULL AND amount <> 0 AND original_currency_amount <> 0
      AND {normalize_text("original_currency")} NOT IN ('', 'pln'))"""
_LOWER_MEDIAN = "list(rate ORDER BY rate)[(count(*) + 1) // 2]"

DAILY_FX_RATES = f"""
WITH days AS (
    SELECT currency, payment_date::DATE AS observed_on, count(*) AS lines, {_LOWER_MEDIAN} AS rate
    FROM {_LINE_RATES} GROUP BY 1, 2),
calendar AS (
    SELECT currency, unnest(generate_series(min(observed_on), max(observed_on), INTERVAL 1 DAY))::DATE AS rate_date
    FROM days GROUP BY currency)
SELECT c.currency, rate_date, if(rate_date = observed_on, lines, 0) AS line_count, observed_on, rate
FROM calendar c ASOF JOIN days d ON c.currency = d.currency AND rate_date >= observed_on"""

FX_RATE_OUTLIERS = f"""
WITH rates AS (SELECT *, {month("payment_date")} AS paid_in FROM {_LINE_RATES})
SELECT line_id, payment_date, currency, rate, usual_rate
FROM rates JOIN (SELECT currency, paid_in, {_LOWER_MEDIAN} AS usual_rate FROM rates GROUP BY 1, 2)
    USING (currency, paid_in)
WHERE abs(rate::DECIMAL(30,4) - usual_rate) * 10 > usual_rate"""

EMPLOYEE_PRIVATE_BALANCES = f"""
SELECT *, sum(private_amount) OVER (PARTITION BY employee ORDER BY payment_month) AS running_amount
FROM (SELECT {normalize_text("account_number")} AS employee, {month("payment_date")} AS payment_month,
             count(*) AS line_count, sum(amount) AS private_amount
      FROM bank_statement_details
      WHERE payment_date IS NOT NULL AND amount IS NOT NULL AND {has_text("account_number")} AND external_id IN (
          SELECT k.external_id FROM dimensions_key_account k JOIN lookups ON lookup_id = expenditure_type_id
          WHERE kind = 'expenditure_type' AND {normalize_text("lookup_text")} IN ('prywatny', 'prywatne'))
      GROUP BY 1, 2)"""

DUPLICATE_INVOICE_PAYMENTS = f"""
SELECT *, (paid_amount::DECIMAL(38,2) * (payment_count - 1))::DECIMAL(38,2) AS overpaid
FROM (SELECT creditor_id, {normalize_text("document_number")} AS document,
    coalesce({normalize_text("l.original_currency")}, '') AS currency,
             original_currency_amount AS paid_amount, count(DISTINCT external_id) AS payment_count,
             min(payment_date) AS first_paid, max(payment_date) AS last_paid
      FROM bank_statement_details l JOIN dimensions_accountant USING (bank_statement_detail_id)
      WHERE external_id IS NOT NULL AND creditor_id IS NOT NULL AND document <> '' AND paid_amount > 0
      GROUP BY 1, 2, 3, 4 HAVING payment_count >= 2)"""

ANNOTATION_BACKLOG = f"""
SELECT coalesce({normalize_text("account_number")}, '') AS employee, count(*) AS line_count,
       count(*) FILTER (NOT described) AS no_key_account, count(*) FILTER (NOT split) AS no_splits,
       count(*) FILTER (NOT noted) AS no_accountant, count(*) FILTER (incomplete) AS incomplete_count,
       {total("abs(amount)", "incomplete")} AS incomplete_amount,
       min(payment_date) FILTER (incomplete) AS oldest_incomplete
FROM (SELECT *, NOT (described AND split AND noted) AS incomplete FROM (
    SELECT *, EXISTS (FROM dimensions_key_account k WHERE k.external_id = l.external_id) AS described,
           EXISTS (FROM dimensions_controlling s
           WHERE s.bank_statement_detail_id = l.bank_statement_detail_id) AS split,
           EXISTS (FROM dimensions_accountant a WHERE a.bank_statement_detail_id = l.bank_statement_detail_id) AS noted
    FROM bank_statement_details l))
GROUP BY 1"""

AUDIT_SAMPLE = f"""
SELECT *, ({cents("running_total")} // 5000000 - {cents("running_total - abs(amount)")} // 5000000)::BIGINT AS hit_count
FROM (SELECT bank_statement_detail_id AS line_id, amount, sum(abs(amount)) OVER (ORDER BY line_id) AS running_total
      FROM bank_statement_details WHERE amount <> 0)
WHERE hit_count >= 1"""

FREQUENT_PAYMENT_DESCRIPTIONS = f"""
SELECT {normalize_text("description")} AS description, count(*) AS line_count
FROM bank_statement_details WHERE {has_text("description")}
GROUP BY 1 QUALIFY line_count * 1000 > sum(line_count) OVER ()"""

LINKED_PAYMENT_GROUPS = f"""
WITH RECURSIVE lines AS (SELECT bank_statement_detail_id AS line_id, external_id FROM bank_statement_details),
documents AS (
    SELECT line_id, {normalize_text("document_number")} AS document
    FROM lines JOIN dimensions_accountant ON line_id = bank_statement_detail_id
    UNION SELECT line_id, {normalize_text("number_of_document")} FROM lines JOIN dimensions_key_account USING (external_id)),
marks AS (
    SELECT line_id, creditor_id || ':' || document AS mark
    FROM documents JOIN dimensions_accountant ON line_id = bank_statement_detail_id WHERE document <> ''
    UNION SELECT line_id, external_id::VARCHAR FROM lines),
stars AS (SELECT line_id AS a, min(line_id) OVER (PARTITION BY mark) AS b FROM marks WHERE mark IS NOT NULL),
links AS (SELECT a, b FROM stars UNION SELECT b, a FROM stars),
reached(line_id, origin) AS (
    SELECT line_id, line_id FROM lines WHERE NOT EXISTS (FROM links WHERE a = line_id AND b < a)
    UNION SELECT b, origin FROM reached JOIN links ON a = line_id WHERE b > origin)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT line_id, min(origin) AS group_id FROM reached GROUP BY 1)"""

# Exact reference results for the sketch-based approximations.

EXACT_DISTINCT_DOCUMENTS = f"""
SELECT creditor_id, period, count(*) AS pair_count,
       count(DISTINCT nullif({normalize_text("document_number")}, '')) AS document_count,
       count(DISTINCT nullif({normalize_text("account_number")}, '')) AS employee_count
FROM (SELECT *, unnest([strftime(payment_date, '%Y-%m'), 'all']) AS period FROM bank_statement_details)
JOIN dimensions_accountant USING (bank_statement_detail_id)
WHERE payment_date IS NOT NULL AND creditor_id IS NOT NULL GROUP BY 1, 2"""

SORTED_EXPENSES = """
SELECT cost_account_id, list(position_amount ORDER BY position_amount) AS amounts
FROM dimensions_controlling WHERE cost_account_id IS NOT NULL AND position_amount > 0 GROUP BY 1"""
