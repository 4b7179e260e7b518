"""DuckDB statements that state the catalog and daily-flow queries' results.

Directory pages are parsed with DuckDB's JSON functions; ids follow the
band rules with window functions. Flows reuse the ledger statements.
"""

from ledgerflow.operators.ledger_sql import LEDGER_BASE, TRANSFERS_CTE, _id_name, _name_id, _round_trips


def _contract_list(path: str, second: bool) -> str:
    n = f"json_array_length(j, '{path}')::BIGINT"
    if not second:
        item = f"json_extract_string(j, '{path}[' || i || '].address')"
        return f"CASE WHEN json_type(j, '{path}') = 'ARRAY' THEN [{item} FOR i IN range({n})] ELSE [] END"
    kind = f"json_type(j, '{path}[' || i || ']')"
    item = (f"CASE {kind} WHEN 'VARCHAR' THEN json_extract_string(j, '{path}[' || i || ']') "
            f"WHEN 'OBJECT' THEN json_extract_string(j, '{path}[' || i || '].address') END")
    return (f"CASE WHEN json_type(j, '{path}') = 'ARRAY' THEN "
            f"[{item} FOR i IN range({n}) IF {kind} IN ('VARCHAR', 'OBJECT')] ELSE [] END")


def _reason(second: bool) -> str:
    empty = "WHEN list_contains(contracts, '') THEN 'empty_name' " if second else ""
    return (f"CASE WHEN len(contracts) = 0 THEN 'no_contracts' {empty}"
            f"WHEN NOT list_bool_and([{_round_trips('c')} FOR c IN contracts]) THEN 'bad_name' END")


# Parsed pages of both directories and the first directory's loads.
DIRECTORY_BASE = f"""
, pages AS (SELECT fetch_id, directory, kind, body::JSON AS j FROM dapp_feed WHERE json_valid(body)),
plist AS (
  SELECT fetch_id, position::INTEGER AS position,
         TRY_CAST(json_extract_string(j, '$.data.list[' || position || '].id') AS INTEGER) AS id
  FROM (SELECT fetch_id, j, unnest(range(json_array_length(j, '$.data.list')::BIGINT)) AS position
        FROM pages WHERE directory = 'first' AND kind = 'list' AND json_type(j, '$.data.list') = 'ARRAY')
),
pd AS (
  SELECT TRY_CAST(json_extract_string(j, '$.data.info.id') AS INTEGER) AS id,
         json_extract_string(j, '$.data.info.author') AS author, json_extract_string(j, '$.data.info.title') AS title,
         json_extract_string(j, '$.data.info.description') AS description,
         json_extract_string(j, '$.data.info.url') AS url, json_extract_string(j, '$.data.info.category') AS category,
         json_extract_string(j, '$.data.info.slug') AS slug, {_contract_list('$.data.contracts', False)} AS contracts
  FROM pages WHERE directory = 'first' AND kind = 'detail' AND json_type(j, '$.data.info') = 'OBJECT'
       AND TRY_CAST(json_extract_string(j, '$.data.info.id') AS INTEGER) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetch_id DESC) = 1
),
sl AS (
  SELECT fetch_id, position::INTEGER AS position, json_extract_string(j, '$[' || position || '].identifier') AS identifier
  FROM (SELECT fetch_id, j, unnest(range(json_array_length(j)::BIGINT)) AS position
        FROM pages WHERE directory = 'second' AND kind = 'list' AND json_type(j) = 'ARRAY')
  WHERE upper(json_extract_string(j, '$[' || position || '].chain.name')) = 'EOS'
),
sd AS (
  SELECT fetch_id, json_extract_string(j, '$.app.identifier') AS slug,
         coalesce(json_extract_string(j, '$.app.developer'), '') AS author,
         coalesce(json_extract_string(j, '$.app.abstract'), '') AS title,
         coalesce(json_extract_string(j, '$.app.desc_en'), '') AS description,
         coalesce(json_extract_string(j, '$.app.url'), '') AS url,
         coalesce(json_extract_string(j, '$.app.category.name'), '') AS category,
         {_contract_list('$.app.contracts', True)} AS contracts
  FROM pages WHERE directory = 'second' AND kind = 'detail' AND json_type(j, '$.app') = 'OBJECT'
),
first_rows AS (
  SELECT * FROM pd WHERE id IN (SELECT id FROM plist) AND ({_reason(False)}) IS NULL
),
sd_valid AS (
  SELECT * FROM sd WHERE ({_reason(True)}) IS NULL
  QUALIFY row_number() OVER (PARTITION BY slug ORDER BY fetch_id DESC) = 1
),
loads AS (
  SELECT sl.fetch_id AS lf, sl.position AS lp, d.* FROM sl JOIN sd_valid d ON d.slug = sl.identifier
),
ranked AS (
  SELECT *, lower(slug) AS lslug,
         row_number() OVER (PARTITION BY lower(slug) ORDER BY lf, lp) AS rn_first,
         row_number() OVER (PARTITION BY lower(slug) ORDER BY lf DESC, lp DESC) AS rn_last
  FROM loads
),
slug_first AS (SELECT lslug, lf, lp FROM ranked WHERE rn_first = 1),
slug_last AS (SELECT * FROM ranked WHERE rn_last = 1)
"""


def _resolution(catalog: str) -> str:
    return f"""
, matches AS (
  SELECT s.lslug, s.lf, s.lp,
         min(c.id) FILTER (WHERE c.id > 1000000 AND c.id < 3000000) AS reused,
         min(c.id) FILTER (WHERE c.id < 1000000) AS first_id
  FROM slug_first s LEFT JOIN ({catalog}) c ON lower(c.slug) = s.lslug GROUP BY ALL
),
band_top AS (SELECT coalesce(max(id), 2000000) AS b FROM ({catalog}) WHERE id > 2000000 AND id < 3000000),
resolved AS (
  SELECT lslug, coalesce(reused, first_id + 1000000)::INTEGER AS id,
         CASE WHEN reused IS NOT NULL THEN 'reused' ELSE 'shifted' END AS rule
  FROM matches WHERE reused IS NOT NULL OR first_id IS NOT NULL
  UNION ALL
  SELECT lslug, ((SELECT b FROM band_top) + row_number() OVER (ORDER BY lf, lp))::INTEGER, 'new'
  FROM matches WHERE reused IS NULL AND first_id IS NULL
)
"""


_LOADED = """
, loaded AS (
  SELECT id, author, slug, description, title, url, category, contracts FROM first_rows
  UNION ALL
  SELECT r.id, s.author, s.slug, s.description, s.title, s.url, s.category, s.contracts
  FROM slug_last s JOIN resolved r USING (lslug)
)
"""

_CONTRACTS = f"""
, contract_rows AS (
  SELECT DISTINCT {_name_id('name')} AS contract, id AS dapp_id
  FROM (SELECT id, unnest(list_distinct(contracts)) AS name FROM loaded)
  WHERE {_name_id('name')} IS NOT NULL
),
contract_set AS (SELECT DISTINCT contract FROM contract_rows)
"""

CATALOG_BASE = "WITH seed AS (SELECT 1)" + DIRECTORY_BASE + _resolution("SELECT id, slug FROM first_rows") + _LOADED + _CONTRACTS

PRIMARY_LISTING_SQL = CATALOG_BASE + "SELECT fetch_id, position, id FROM plist WHERE id IS NOT NULL"
LISTING_MERGE_SQL = CATALOG_BASE + """
SELECT (row_number() OVER (ORDER BY id))::INTEGER AS ordinal, id
FROM (SELECT DISTINCT id FROM plist WHERE id IS NOT NULL)
"""
PRIMARY_DAPPS_SQL = CATALOG_BASE + "SELECT id, author, title, description, url, category, slug, contracts FROM pd"
SECONDARY_LISTING_SQL = CATALOG_BASE + "SELECT fetch_id, position, identifier FROM sl"
SECONDARY_DAPPS_SQL = CATALOG_BASE + "SELECT * FROM sd"
DAPP_VALIDITY_SQL = CATALOG_BASE + f"""
SELECT 'first' AS directory, CAST(id AS VARCHAR) AS source_key, ({_reason(False)}) IS NULL AS valid,
       {_reason(False)} AS reason FROM pd
UNION ALL
SELECT 'second', CAST(fetch_id AS VARCHAR), ({_reason(True)}) IS NULL, {_reason(True)} FROM sd
"""
CATALOG_LOAD_SQL = CATALOG_BASE + "SELECT id, author, slug, description, title, url, category FROM loaded"
CATALOG_CONTRACTS_SQL = CATALOG_BASE + "SELECT contract, dapp_id FROM contract_rows"
DAPP_ID_RESOLUTION_SQL = ("WITH seed AS (SELECT 1)" + DIRECTORY_BASE
                          + _resolution("SELECT id, slug FROM dapp_catalog")
                          + "SELECT lslug AS slug, id, rule FROM resolved")
SLUG_MATCHES_SQL = ("WITH seed AS (SELECT 1)" + DIRECTORY_BASE + """
SELECT DISTINCT s.slug, c.id FROM (SELECT DISTINCT slug FROM sd WHERE slug IS NOT NULL) s
JOIN dapp_catalog c ON lower(c.slug) = lower(s.slug)
""")
CATALOG_COVERAGE_SQL = """
WITH b AS (
  SELECT CASE WHEN id < 1000000 THEN 'first' WHEN id <= 2000000 THEN 'shifted'
              WHEN id < 3000000 THEN 'second' ELSE 'other' END AS band, id FROM dapp_catalog
), g AS (SELECT band, count(*) AS n_rows, max(id)::INTEGER AS max_id FROM b GROUP BY band)
SELECT band, n_rows, max_id,
       NOT EXISTS (SELECT 1 FROM g WHERE band = 'first') AS loads_first,
       NOT EXISTS (SELECT 1 FROM g WHERE band IN ('shifted', 'second')) AS loads_second
FROM g
"""

_FLOW_INPUT = LEDGER_BASE + TRANSFERS_CTE + DIRECTORY_BASE + _resolution("SELECT id, slug FROM first_rows") + _LOADED + _CONTRACTS + """
, sides AS (
  SELECT s.block_num, s.transaction_id, s.action_num, s.day, s.quantity, s.action_contract, s.token_name,
         0::SMALLINT AS side, s.from_account AS contract, s.to_account AS counterparty
  FROM settled s WHERE s.transaction_status = 0 AND s.from_account IN (SELECT contract FROM contract_set)
  UNION ALL
  SELECT s.block_num, s.transaction_id, s.action_num, s.day, s.quantity, s.action_contract, s.token_name,
         1::SMALLINT, s.to_account, s.from_account
  FROM settled s WHERE s.transaction_status = 0 AND s.to_account IN (SELECT contract FROM contract_set)
),
agg AS (
  SELECT day, action_contract, token_name, contract, side AS direction,
         sum(quantity)::DECIMAL(38,18) AS total_quantity, count(*) AS transfer_count,
         CASE WHEN side = 0 THEN 1 ELSE count(DISTINCT counterparty) END AS from_count,
         CASE WHEN side = 1 THEN 1 ELSE count(DISTINCT counterparty) END AS to_count
  FROM sides GROUP BY day, action_contract, token_name, contract, side
)
"""

DAPP_TRANSFERS_SQL = _FLOW_INPUT + "SELECT block_num, transaction_id, action_num, side, contract, day, quantity FROM sides"
DAILY_FLOWS_SQL = _FLOW_INPUT + """
SELECT * FROM agg
WHERE day > DATE '1970-01-01' AND day < (SELECT max(day) FROM settled)
"""
DAPP_OUTFLOW_SQL = _FLOW_INPUT + """
SELECT day, action_contract, token_name, contract, total_quantity, transfer_count, from_count, to_count
FROM agg WHERE direction = 0 AND day <> DATE '1970-01-01'
"""
DAPP_INFLOW_SQL = _FLOW_INPUT + """
SELECT day, action_contract, token_name, contract, total_quantity, transfer_count, from_count, to_count
FROM agg WHERE direction = 1 AND day <> DATE '1970-01-01'
"""
FLOWS_EXPORT_SQL = _FLOW_INPUT + f"""
SELECT day, CASE WHEN action_contract = 0 THEN NULL ELSE {_id_name('action_contract')} END AS action_contract,
       token_name, CASE WHEN contract = 0 THEN NULL ELSE {_id_name('contract')} END AS contract,
       CASE direction WHEN 0 THEN 'from' ELSE 'to' END AS direction,
       rtrim(rtrim(CAST(total_quantity AS VARCHAR), '0'), '.') AS total_quantity,
       transfer_count, from_count, to_count
FROM agg WHERE day > DATE '1970-01-01' AND day < (SELECT max(day) FROM settled)
"""
