"""DuckDB SQL equivalent of the month-end close control totals."""

from ledgerspark.plans.ledger.sql import THIN_CAP_REPORT
from ledgerspark.plans.postings.sql import BANK_POSTING_EXPORT
from ledgerspark.plans.settlements.sql import DISTINCT_ROWS, SETTLEMENT_REPORT
from ledgerspark.plans.sql_terms import total

MONTH_END_CLOSE = f"""
SELECT 'bank_posting_export' AS job_name, count(*) AS row_count, count(DISTINCT line_id) AS unit_count,
       {total("amount")} AS control_total
FROM ({BANK_POSTING_EXPORT})
UNION ALL SELECT 'settlement_report', (SELECT count(*) FROM ({SETTLEMENT_REPORT})), count(*),
    {total("do_rozliczenia_pln")}
FROM ({DISTINCT_ROWS})
UNION ALL SELECT 'thin_cap_report', count(*), coalesce(sum(line_count), 0)::BIGINT, {total("value_total")}
FROM ({THIN_CAP_REPORT})"""
