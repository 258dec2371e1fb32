"""DuckDB SQL equivalents of the ledger queries. Subtrees are resolved by pairwise path prefix matching."""

from ledgerspark.plans.ledger.balances import FIGURES
from ledgerspark.plans.ledger.rules import POSITIONS
from ledgerspark.plans.sql_terms import (
    cents,
    divide,
    elements,
    normalize_text,
    from_units,
    has_text,
    json_object,
    total,
)
from ledgerspark.sources.schemas import BALANCE_DOCUMENTS, MAPPING_DOCUMENTS

_YEAR_END = "TIMESTAMP '2024-12-31'"
_MONTH_ENDS = "SELECT last_day(make_date(2024, month::INT, 1))::TIMESTAMP AS as_of FROM range(1, 13) months(month)"


def _path(column: str) -> str:
    integer_pattern = r"(0|-?[1-9]\d{0,14})"
    return rf"if(regexp_full_match({column}, '/({integer_pattern}(\.{integer_pattern})*/)*'), {column}, NULL)"


def _parent_path_sql(path: str) -> str:
    return f"if({path} = '/', NULL, regexp_replace({path}, '[^/]+/$', ''))"


def _path_segments_sql(path: str) -> str:
    return f"list_transform(regexp_extract_all({path}, '[^/]+'), lambda step: string_split(step, '.')::BIGINT[])"


def build_report_ctes(
    as_of_query: str = f"SELECT {_YEAR_END} AS as_of", mapped_by: str = "as_of"
) -> str:
    """Build a WITH clause with one CTE per report stage, for the as-of dates returned by `as_of_query`."""
    caption_values = ", ".join(
        f"('{position.english.lower()}', {position.heading}, {position.detail})"
        for position in POSITIONS
    )
    return f"""
WITH moments AS ({as_of_query}),
chart AS (SELECT *, {_path("node")} AS path, {_parent_path_sql("path")} AS parent, len({_path_segments_sql("path")})::INT AS depth
FROM accounts),
tenants AS (SELECT DISTINCT tenant_id FROM accounts WHERE tenant_id IS NOT NULL),
reported AS (FROM chart WHERE tenant_id IS NOT NULL AND {normalize_text("account_type")} = 'wynikowe'),
leaves AS (FROM reported a WHERE NOT EXISTS (FROM reported c WHERE c.tenant_id = a.tenant_id AND c.parent = a.path)),
childless AS (
    FROM chart a
    WHERE tenant_id IS NOT NULL AND NOT EXISTS (FROM chart c WHERE c.tenant_id = a.tenant_id AND c.parent = a.path)),
in_force AS (
    SELECT account_id, as_of, map_version_id, map_entry_id FROM trial_balance_map_entries, moments
    WHERE account_id IS NOT NULL AND create_date <= {mapped_by}
    QUALIFY map_version_id = max(map_version_id) OVER (PARTITION BY account_id, as_of)),
decoded AS (
    SELECT map_entry_id, report_id, name, value::BIGINT AS tree_node_id,
           CASE {normalize_text("name")} WHEN 'treenodedebitid' THEN 'Wn' WHEN 'treenodecreditid' THEN 'Ma' END AS side
    FROM {elements(MAPPING_DOCUMENTS)} WHERE is_good),
links AS (FROM leaves JOIN in_force USING (account_id) JOIN decoded USING (map_entry_id) WHERE report_id IN (22, 27)),
figures AS (SELECT amount_payload_id, {", ".join(FIGURES.values())} FROM {elements(BALANCE_DOCUMENTS)} WHERE is_good),
sided AS (SELECT amount_payload_id, unnest(['Wn', 'Ma']) AS side, unnest([saldo_wn, saldo_ma]) AS balance FROM figures),
sides AS (
    SELECT as_of, account_id, side, balance
    FROM trial_balance_amounts JOIN moments ON create_date = as_of JOIN sided USING (amount_payload_id)
    WHERE account_id IS NOT NULL AND balance <> 0),
nodes AS (SELECT *, {_path_segments_sql(_path("node"))} AS display, {_path("report_node")} AS calculation FROM tree_nodes),
positions AS (
    SELECT as_of, account_id, tree_node_id, tenant_id, symbol, account_name, -sum(balance) AS balance
    FROM links JOIN sides USING (as_of, account_id, side) SEMI JOIN nodes USING (tree_node_id) GROUP BY ALL),
slots AS (SELECT as_of, tenant_id, tree_node_id FROM moments, tenants, nodes
WHERE report_id IN (22, 27) AND tree_node_id <> 202),
valued AS (
    SELECT *, 'detail' AS row_kind FROM positions
    UNION ALL SELECT as_of, 0, tree_node_id, tenant_id, '', '', sum(balance), 'subtotal' FROM positions
    GROUP BY 1, 3, 4),
filled AS (
    SELECT as_of, tenant_id, tree_node_id, coalesce(row_kind, 'empty') AS row_kind, account_id, symbol, account_name,
           coalesce(balance, 0)::DECIMAL(38,2) AS balance
    FROM slots LEFT JOIN valued USING (as_of, tenant_id, tree_node_id)),
subtrees AS (
    SELECT as_of, tenant_id, top.tree_node_id, count(*) AS n, {cents("sum(balance)")} AS sub
    FROM filled JOIN nodes below USING (tree_node_id)
    JOIN nodes top ON len(top.display) = 1 AND starts_with(below.calculation, top.calculation) GROUP BY 1, 2, 3),
rolled AS (
    SELECT as_of, tenant_id, tree_node_id, symbol, account_name,
           {from_units("CASE WHEN n IS NULL THEN own WHEN own = 0 THEN k * sub // 2 ELSE own * n END", 38)} AS value,
           {from_units("if(n IS NOT NULL AND own = 0, k * sub // 2, own)", 38)} AS plain_value
    FROM (SELECT as_of, tenant_id, tree_node_id, min(symbol) AS symbol, min(account_name) AS account_name,
                 {cents("sum(balance)")} AS own, count(*) AS k
          FROM filled f WHERE tree_node_id <> 1 GROUP BY 1, 2, 3, {normalize_text("f.symbol")}, {normalize_text("f.account_name")})
    LEFT JOIN subtrees USING (as_of, tenant_id, tree_node_id)),
lines AS (
    SELECT as_of, tenant_id, tree_node_id,
           rank() OVER (PARTITION BY as_of, tenant_id
                        ORDER BY display NULLS FIRST, coalesce({normalize_text("r.account_name")}, '')) AS sort_rank,
           CASE WHEN heading = 44 AND tree_node_id = 336 THEN 2
                WHEN {has_text("r.symbol")} THEN detail ELSE heading END AS "position",
           if("position" IN (43, 45) OR "position" BETWEEN 4 AND 36 AND "position" = detail, '',
               description) AS description,
           if(is_negative, -value, value) AS value, coalesce(symbol, '') AS symbol,
           coalesce(account_name, '') AS account_name
    FROM rolled r JOIN nodes USING (tree_node_id)
    LEFT JOIN (VALUES {caption_values}) captions(caption, heading, detail) ON caption = {normalize_text("description")}),
trial AS (
    SELECT account_id, create_date, tenant_id, count(*) AS element_count,
           {", ".join(f"{total(field)} AS {name}" for name, field in FIGURES.items())}
    FROM trial_balance_amounts JOIN accounts USING (account_id) JOIN figures USING (amount_payload_id)
    WHERE create_date IS NOT NULL GROUP BY 1, 2, 3),
own_amounts AS (
    SELECT tenant_id, tree_node_id, report_id, calculation, sum(if(side = 'Ma', balance, -balance)) AS amount
    FROM (SELECT DISTINCT tenant_id, account_id, side, tree_node_id, report_id, calculation
          FROM childless JOIN in_force USING (account_id) JOIN decoded USING (map_entry_id)
          JOIN nodes USING (tree_node_id, report_id))
    JOIN sides USING (account_id, side) GROUP BY ALL),
tree_totals AS (
    SELECT t.tenant_id, n.tree_node_id, n.report_id, {total("amount", "o.tree_node_id = n.tree_node_id")} AS own_amount,
           {total("amount")} AS total, if(n.is_negative, -total, total) AS shown
    FROM tenants t JOIN nodes n ON true LEFT JOIN own_amounts o ON o.tenant_id = t.tenant_id
        AND (o.tree_node_id = n.tree_node_id OR o.report_id = n.report_id AND starts_with(o.calculation, n.calculation))
    GROUP BY 1, 2, 3, n.is_negative),
financing AS (
    SELECT tenant_id, {total("shown", f"report_id IN (22, 27) AND {normalize_text('description')} = 'excess'")} AS excess,
           {total("shown", f"report_id IN (22, 27) AND {normalize_text('description')} = 'ebitda'")} AS ebitda
    FROM tenants LEFT JOIN (FROM tree_totals JOIN tree_nodes USING (tree_node_id, report_id)) USING (tenant_id)
    GROUP BY 1)
"""


_REPORT_CTES = build_report_ctes()

_LINE_JSON = json_object(
    {
        "Id": ('"position"', False),
        "Description": ("description", True),
        "Value": ("value", False),
        "Account": ("symbol", True),
        "Name": ("account_name", True),
    }
)

THIN_CAP_REPORT = f"""{_REPORT_CTES}
SELECT tenant_id, 22 AS report_id, '[' || string_agg(line, ',' ORDER BY sort_rank, line) || ']' AS data,
       count(*) AS line_count, sum(value) AS value_total
FROM (SELECT *, {_LINE_JSON} AS line FROM lines) GROUP BY 1"""

LEAF_ACCOUNTS = f"{_REPORT_CTES} SELECT account_id, tenant_id, node, symbol, account_name FROM leaves"

ACCOUNT_PATHS = f"""{_REPORT_CTES}
SELECT account_id, tenant_id, node, depth, parent AS parent_node,
       nullif(regexp_extract(path, '^/[^/]+/'), '') AS top_node,
       row_number() OVER (PARTITION BY tenant_id ORDER BY {_path_segments_sql("path")}, account_id) AS tree_rank,
       (SELECT count(*) FROM chart b
        WHERE b.tenant_id = a.tenant_id AND b.path <> a.path AND starts_with(b.path, a.path)) AS descendant_count
FROM chart a WHERE tenant_id IS NOT NULL AND path IS NOT NULL"""

CURRENT_MAPPING_VERSIONS = f"""
SELECT account_id, map_version_id, map_entry_id, create_date, max(create_date) OVER same AS latest_create_date,
       count(*) OVER same AS version_count, create_date < latest_create_date AS is_backdated
FROM trial_balance_map_entries WHERE account_id IS NOT NULL AND create_date <= {_YEAR_END}
WINDOW same AS (PARTITION BY account_id) QUALIFY map_version_id = max(map_version_id) OVER same"""

MAPPING_VALIDITY_INTERVALS = """
SELECT * FROM (
    SELECT map_version_id, account_id, map_entry_id, create_date AS valid_from,
           (SELECT min(create_date) FROM trial_balance_map_entries h
            WHERE h.account_id = v.account_id AND h.map_version_id > v.map_version_id) AS valid_to
    FROM trial_balance_map_entries v WHERE account_id IS NOT NULL AND create_date IS NOT NULL)
WHERE coalesce(valid_to > valid_from, true)"""

ACCOUNT_MAPPINGS = f"{_REPORT_CTES} SELECT tenant_id, account_id, report_id, tree_node_id, side FROM links"

ACCOUNT_SIDE_BALANCES = f"{_REPORT_CTES} SELECT account_id, side, balance FROM sides"

THIN_CAP_POSITIONS = f"{_REPORT_CTES} SELECT * EXCLUDE (as_of) FROM positions"

THIN_CAP_TEMPLATE_ROWS = f"{_REPORT_CTES} SELECT * EXCLUDE (as_of) FROM filled"

THIN_CAP_ROLLUP = f"{_REPORT_CTES} SELECT * EXCLUDE (as_of, plain_value) FROM rolled"

THIN_CAP_LINES = f"{_REPORT_CTES} SELECT * EXCLUDE (as_of) FROM lines"

THIN_CAP_HISTORY = f"{build_report_ctes(_MONTH_ENDS)} FROM lines"

UNMAPPED_BALANCES = f"""{_REPORT_CTES}
SELECT *, CASE WHEN account_id NOT IN (SELECT account_id FROM in_force) THEN 'no_version'
               WHEN EXISTS (FROM links l WHERE l.account_id = s.account_id AND l.side = s.side) THEN 'off_report'
               ELSE 'no_mapping' END AS reason
FROM (SELECT account_id, side, tenant_id, sum(balance) AS balance FROM leaves JOIN sides USING (account_id)
GROUP BY ALL) s
ANTI JOIN (FROM links SEMI JOIN slots USING (tree_node_id)) USING (account_id, side)"""

MAPPING_RESTATEMENT = f"""
SELECT tenant_id, tree_node_id, {total("balance", "NOT newest")} AS reported, {total("balance", "newest")} AS restated,
       restated - reported AS difference
FROM (SELECT *, false AS newest FROM ({_REPORT_CTES} FROM positions)
      UNION ALL SELECT *, true FROM ({build_report_ctes(mapped_by="create_date")} FROM positions))
GROUP BY 1, 2 HAVING difference <> 0"""

_ROW_ISSUES = " UNION ALL ".join(
    f"""SELECT '{table}', 'unknown_account', account_id FROM {table} ANTI JOIN accounts USING (account_id)
        UNION ALL SELECT '{table}', 'unknown_document', account_id FROM {table}
        ANTI JOIN {document_spec.table} USING ({document_spec.id_column})
        UNION ALL SELECT '{table}', 'no_date', account_id FROM {table} WHERE create_date IS NULL"""
    for table, document_spec in [
        ("trial_balance_map_entries", MAPPING_DOCUMENTS),
        ("trial_balance_amounts", BALANCE_DOCUMENTS),
    ]
)

LEDGER_INPUT_CHECKS = f"""{_REPORT_CTES}
SELECT *, count(*) AS row_count FROM (
    SELECT 'accounts' AS source_table, 'no_tenant' AS problem, account_id FROM chart WHERE tenant_id IS NULL
    UNION ALL SELECT 'accounts', 'no_path', account_id FROM chart WHERE path IS NULL
    UNION ALL SELECT 'accounts', 'shared_path', account_id FROM chart a
        SEMI JOIN chart b ON a.tenant_id = b.tenant_id AND a.path = b.path AND a.account_id <> b.account_id
    UNION ALL SELECT 'accounts', 'missing_parent', account_id FROM chart a
        ANTI JOIN chart b ON a.tenant_id = b.tenant_id AND a.parent = b.path WHERE depth >= 2 AND tenant_id IS NOT NULL
    UNION ALL {_ROW_ISSUES}
    UNION ALL SELECT 'trial_balance_amounts', 'repeated', account_id FROM trial_balance_amounts
        WHERE account_id IS NOT NULL QUALIFY count(create_date) OVER (PARTITION BY account_id, create_date) > 1)
GROUP BY ALL"""

TRIAL_BALANCE_LOAD = f"{_REPORT_CTES} FROM trial"

TRIAL_BALANCE_ROLLUP = f"""{_REPORT_CTES},
below AS (
    SELECT a.account_id, a.tenant_id, b.account_id AS lower_id
    FROM chart a JOIN chart b ON a.tenant_id = b.tenant_id AND a.path <> b.path AND starts_with(b.path, a.path)),
sums AS (
    SELECT b.account_id, create_date, b.tenant_id, count(*) AS leaf_count,
           sum(debit_balance - credit_balance) AS rolled_net
    FROM below b JOIN trial t ON t.account_id = lower_id WHERE lower_id NOT IN (SELECT account_id FROM below)
    GROUP BY ALL)
SELECT sums.*, debit_balance - credit_balance AS stored_net, stored_net - rolled_net AS difference
FROM sums LEFT JOIN trial USING (account_id, create_date)"""

TRIAL_BALANCE_MOVEMENTS = f"""{_REPORT_CTES}
SELECT account_id, create_date, debit_balance - credit_balance AS net_balance,
       debit_turnover - credit_turnover AS net_turnover, lag(create_date) OVER by_date AS previous_date,
       net_balance - lag(net_balance) OVER by_date AS movement, movement - net_turnover AS unexplained
FROM trial WINDOW by_date AS (PARTITION BY account_id ORDER BY create_date)"""

BALANCES_CARRIED_FORWARD = f"""{build_report_ctes(_MONTH_ENDS)}
SELECT account_id, as_of, create_date AS source_date, debit_balance, credit_balance, create_date = as_of AS is_exact
FROM trial JOIN moments ON create_date <= as_of
QUALIFY create_date = max(create_date) OVER (PARTITION BY account_id, as_of)"""

REPORT_TREE_TOTALS = f"{_REPORT_CTES} FROM tree_totals"

FINANCING_COST_RANKING = f"""{_REPORT_CTES}
SELECT *, if(ratio IS NULL, NULL, rank() OVER (ORDER BY ratio DESC NULLS LAST)) AS place
FROM (SELECT *, if(ebitda > 0, {from_units(divide(f"{cents('excess')} * 10000", cents("ebitda")), 38, 4)},
    NULL) AS ratio
      FROM financing)"""

# Queries for the individual report stages.

FILTER_TENANT_ACCOUNTS = (
    f"{_REPORT_CTES} SELECT account_id, tenant_id, account_type FROM reported"
)

PATH_PARENT = (
    f"{_REPORT_CTES} SELECT account_id, node, parent AS parent_node FROM chart"
)

PATH_IS_TOP_LEVEL = (
    f"{_REPORT_CTES} SELECT account_id, node, depth = 1 AS is_top_level FROM chart"
)

PATH_TO_STRING = f"{_REPORT_CTES} SELECT account_id, {_path_segments_sql('path')} AS steps, path FROM chart"

PATH_IS_DESCENDANT = f"""{_REPORT_CTES}
SELECT account_id, tree_node_id, coalesce(calculation LIKE (
    SELECT calculation || '%' FROM nodes WHERE tree_node_id = 336), false) AS is_financing_cost
FROM links JOIN nodes USING (tree_node_id)"""

TREE_LEAVES = (
    f"{_REPORT_CTES} SELECT account_id, tenant_id, account_type, node FROM childless"
)

JOIN_DESCENDANTS = f"""{_REPORT_CTES}
SELECT min(top.account_id) AS head_id, below.account_id FROM chart top
JOIN chart below ON below.tenant_id = top.tenant_id AND starts_with(below.path, top.path) WHERE top.depth = 1
GROUP BY 2"""

SORT_DEPTH_FIRST = f"""{_REPORT_CTES}
SELECT tenant_id, account_id, node, account_name, rank() OVER (
    PARTITION BY tenant_id ORDER BY {_path_segments_sql("path")} NULLS FIRST, {normalize_text("account_name")} NULLS FIRST) AS place
FROM chart WHERE tenant_id IS NOT NULL"""

_ACCOUNT_JSON = json_object(
    {
        "Node": ("node", True),
        "Account": ("symbol", True),
        "Name": ("account_name", True),
    }
)

JSON_ORDERED_ARRAY = f"""{_REPORT_CTES}
SELECT tenant_id,
       '[' || string_agg(entry, ',' ORDER BY {_path_segments_sql("path")} NULLS FIRST, entry) || ']' AS data,
       count(*) AS element_count
FROM (SELECT *, {_ACCOUNT_JSON} AS entry FROM chart WHERE tenant_id IS NOT NULL) GROUP BY tenant_id"""

AGG_INDEPENDENT_MAX = f"""
SELECT account_id, max(map_version_id) AS map_version_id, max(create_date) AS latest_create_date
FROM trial_balance_map_entries WHERE account_id IS NOT NULL AND create_date <= {_YEAR_END} GROUP BY 1"""

ASOF_LATEST_VERSION = f"{build_report_ctes(_MONTH_ENDS)} FROM in_force"

JOIN_INNER_CHAIN = f"""{_REPORT_CTES}
SELECT account_id, symbol, map_version_id, data_json
FROM leaves JOIN in_force USING (account_id) JOIN map_entries USING (map_entry_id)"""

PROJECT_CASE = f"{_REPORT_CTES} SELECT map_entry_id, name, side FROM decoded"

DECODE_ACCOUNT_MAPPINGS = f"{_REPORT_CTES} SELECT * EXCLUDE (name) FROM decoded"

FILTER_INCLUDE_EXCLUDE = f"""{_REPORT_CTES}
SELECT account_id, tree_node_id, side FROM links
WHERE tree_node_id IN (SELECT tree_node_id FROM tree_nodes WHERE report_id IN (22, 27)) AND tree_node_id <> 202"""

SCAN_SNAPSHOT = f"FROM trial_balance_amounts WHERE account_id IS NOT NULL AND create_date = {_YEAR_END}"

JOIN_SNAPSHOT = f"""{_REPORT_CTES}
SELECT account_id, {", ".join(FIGURES.values())} FROM ({SCAN_SNAPSHOT}) JOIN figures USING (amount_payload_id)"""

UNPIVOT_SIDES = f"{_REPORT_CTES} FROM sided WHERE balance IS NOT NULL"

FILTER_NONZERO = f"""{_REPORT_CTES}
SELECT create_date AS as_of, account_id, side, balance FROM trial_balance_amounts JOIN sided USING (amount_payload_id)
WHERE account_id IS NOT NULL AND create_date IS NOT NULL AND balance <> 0"""

JOIN_ACCOUNT_SIDE = f"""{_REPORT_CTES}
SELECT account_id, side, tree_node_id, balance
FROM links JOIN (SELECT account_id, side, sum(balance) AS balance FROM sides GROUP BY ALL) USING (account_id, side)"""

AGG_NEGATED_BALANCE = f"{build_report_ctes(_MONTH_ENDS)} SELECT as_of, account_id, tree_node_id, balance FROM positions"

STAGE_TABLE = f"""{_REPORT_CTES}
SELECT tenant_id, count(*) AS position_count, sum(balance) AS balance FROM positions GROUP BY 1"""

AGG_SUBTOTAL_AND_DETAIL = f"""{_REPORT_CTES}
SELECT tenant_id, tree_node_id, nullif(account_id, if(row_kind = 'subtotal', 0, NULL)) AS account_id,
       row_kind = 'subtotal' AS is_subtotal, balance
FROM valued"""

UNION_PLACEHOLDERS = f"""{_REPORT_CTES}
SELECT tenant_id, tree_node_id, account_id, symbol, account_name, balance FROM filled WHERE row_kind <> 'empty'"""

JOIN_FILL_TEMPLATE = f"{_REPORT_CTES} SELECT tenant_id, tree_node_id, balance FROM filled WHERE row_kind <> 'detail'"

TREE_ROLLUP = f"{_REPORT_CTES} SELECT tenant_id, tree_node_id, symbol, account_name, plain_value AS value FROM rolled"

CLASSIFY_POSITIONS = (
    f'{_REPORT_CTES} SELECT tenant_id, tree_node_id, symbol, "position" FROM lines'
)

BLANK_DETAIL_LABELS = (
    f'{_REPORT_CTES} SELECT tenant_id, tree_node_id, "position", description FROM lines'
)

PRESENT_SIGNED_VALUE = f"{_REPORT_CTES} SELECT tenant_id, tree_node_id, symbol, account_name, value FROM lines"
