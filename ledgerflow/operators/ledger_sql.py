"""DuckDB statements that state the ledger queries' results straight from block_feed.

They parse the JSON with DuckDB's own functions and encode account names
with shifts and masks on 128-bit integers, sharing no code with the Spark
jobs, so tests can compare the two. Each constant is one complete query
over the raw tables registered as views under their names.
"""

# Name symbols in value order: '.' is 0, '1'-'5' are 1-5, 'a'-'z' are 6-31.
_SYMBOLS = ".12345abcdefghijklmnopqrstuvwxyz"


def _name_id(x: str) -> str:
    """SQL for the id of name x (decimal(20,0)), null when x cannot be encoded."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '[.1-5a-z]{{0,13}}') THEN CAST(("
        f"list_reduce([0::UHUGEINT] || [ (instr('{_SYMBOLS}', substr({x}, k, 1)) - 1)::UHUGEINT"
        f" << (64 - 5 * k)::UHUGEINT FOR k IN range(1, least(length({x}), 12) + 1)], lambda a, b: a | b)"
        f" + CASE WHEN length({x}) = 13 THEN ((instr('{_SYMBOLS}', substr({x}, 13, 1)) - 1) & 15)::UHUGEINT"
        f" ELSE 0::UHUGEINT END) AS DECIMAL(20,0)) END)"
    )


def _id_name(x: str) -> str:
    """SQL for the name of id x, trailing dots removed."""
    v = f"CAST({x} AS UHUGEINT)"
    return (
        f"rtrim(array_to_string([substr('{_SYMBOLS}', ((({v}) >> (64 - 5 * k)::UHUGEINT) & 31::UHUGEINT)::INTEGER + 1, 1)"
        f" FOR k IN range(1, 13)], '') || substr('{_SYMBOLS}', (({v}) & 15::UHUGEINT)::INTEGER + 1, 1), '.')"
    )


def _round_trips(x: str) -> str:
    return f"coalesce({_id_name(_name_id(x))} = {x}, false)"


_STATUS = ("CASE {s} WHEN 'executed' THEN 0 WHEN 'soft_fail' THEN 1 WHEN 'hard_fail' THEN 2 "
           "WHEN 'delayed' THEN 3 WHEN 'expired' THEN 4 END::SMALLINT")

# Good fetches, the frontier, one fetch per released block, receipts and actions.
LEDGER_BASE = f"""
WITH parsed AS (
  SELECT snapshot_id, block_num, fetched_at, body::JSON AS j FROM block_feed
  WHERE http_status = 200 AND json_valid(body)
),
good AS (
  SELECT * FROM parsed
  WHERE json_type(j) = 'OBJECT' AND TRY_CAST(json_extract(j, '$.block_num') AS BIGINT) = block_num
),
lim AS (SELECT min(block_num) - 1 AS cur FROM block_feed),
present AS (SELECT DISTINCT block_num FROM good, lim WHERE block_num > cur),
gaps AS (
  SELECT m FROM (SELECT block_num + 1 AS m FROM present UNION ALL SELECT cur + 1 FROM lim)
  WHERE m NOT IN (SELECT block_num FROM present)
),
front AS (SELECT min(m) - 1 AS f FROM gaps),
chosen AS (
  SELECT g.* FROM good g, lim, front WHERE g.block_num > lim.cur AND g.block_num <= front.f
  QUALIFY row_number() OVER (PARTITION BY g.block_num ORDER BY g.snapshot_id) = 1
),
rcpt0 AS (
  SELECT block_num, TRY_CAST(json_extract_string(j, '$.timestamp') AS TIMESTAMP) AS block_time,
         unnest(range(coalesce(json_array_length(j, '$.transactions'), 0)::BIGINT)) AS position, j
  FROM chosen WHERE json_type(j, '$.transactions') = 'ARRAY'
),
rcpt AS (
  SELECT block_num, block_time, position, r,
         json_extract_string(r, '$.status') AS status,
         CASE json_type(r, '$.trx') WHEN 'OBJECT' THEN 'full' WHEN 'VARCHAR' THEN 'id' ELSE 'other' END AS kind
  FROM (SELECT *, json_extract(j, '$.transactions[' || position || ']') AS r FROM rcpt0)
),
act0 AS (
  SELECT block_num, block_time, status, r,
         unnest(range((CASE WHEN json_type(r, '$.trx.transaction.actions') = 'ARRAY'
                      THEN json_array_length(r, '$.trx.transaction.actions') ELSE 0 END)::BIGINT)) AS action_num
  FROM rcpt WHERE kind = 'full'
),
act AS (
  SELECT block_num, block_time, action_num::INTEGER AS action_num,
         CASE WHEN regexp_full_match(json_extract_string(r, '$.trx.id'), '([0-9a-fA-F]{{2}})+')
              THEN unhex(json_extract_string(r, '$.trx.id')) END AS transaction_id,
         {_STATUS.format(s="status")} AS transaction_status,
         TRY_CAST(json_extract_string(r, '$.trx.transaction.expiration') AS TIMESTAMP) AS transaction_expiration,
         json_extract_string(a, '$.account') AS account, json_extract_string(a, '$.name') AS name,
         CASE json_type(a, '$.data') WHEN 'OBJECT' THEN 'object' WHEN 'VARCHAR' THEN 'string' ELSE 'other' END
           AS data_kind,
         CASE WHEN json_type(a, '$.data') = 'OBJECT' THEN json_extract_string(a, '$.data.from') END AS p_from,
         CASE WHEN json_type(a, '$.data') = 'OBJECT' THEN json_extract_string(a, '$.data.to') END AS p_to,
         CASE WHEN json_type(a, '$.data') = 'OBJECT' THEN json_extract_string(a, '$.data.quantity') END AS p_qty,
         CASE WHEN json_type(a, '$.data') = 'OBJECT' THEN json_extract_string(a, '$.data.memo') END AS p_memo,
         CASE WHEN json_type(a, '$.data') = 'OBJECT' THEN json_extract_string(a, '$.data.issuer') END AS p_issuer,
         CASE WHEN json_type(a, '$.data') = 'OBJECT'
              THEN json_extract_string(a, '$.data.maximum_supply') END AS p_supply
  FROM (SELECT *, json_extract(r, '$.trx.transaction.actions[' || action_num || ']') AS a FROM act0)
),
outc AS (
  SELECT DISTINCT block_num, unhex(json_extract_string(r, '$.trx')) AS transaction_id,
         {_STATUS.format(s="status")} AS transaction_status, block_time
  FROM rcpt WHERE kind = 'id' AND regexp_full_match(json_extract_string(r, '$.trx'), '([0-9a-fA-F]{{2}})+')
)
"""


def _asset_cols(q: str) -> str:
    num = f"regexp_extract({q}, '^(-?[0-9]+(\\.[0-9]+)?) ([A-Z]+)$', 1)"
    frac = f"coalesce(regexp_extract({q}, '^-?[0-9]+\\.([0-9]+) [A-Z]+$', 1), '')"
    sym = f"regexp_extract({q}, '^-?[0-9]+(\\.[0-9]+)? ([A-Z]+)$', 2)"
    amount = (f"CASE WHEN length({frac}) <= 18 OR regexp_full_match(substr({frac}, 19), '0+') "
              f"THEN TRY_CAST({num} AS DECIMAL(38,18)) END")
    reason = (f"CASE WHEN {q} IS NULL THEN 'missing_asset' "
              f"WHEN NOT regexp_full_match({q}, '-?[0-9]+(\\.[0-9]+)? [A-Z]+') THEN 'bad_asset' "
              f"WHEN length({sym}) > 8 THEN 'long_symbol' WHEN ({amount}) IS NULL THEN 'out_of_range' END")
    return num, frac, sym, amount, reason


def _bad(x: str) -> str:
    return f"({x} IS NOT NULL AND NOT {_round_trips(x)})"


_T_NUM, _T_FRAC, _T_SYM, _T_AMOUNT, _T_REASON = _asset_cols("p_qty")
_C_NUM, _C_FRAC, _C_SYM, _C_AMOUNT, _C_REASON = _asset_cols("p_supply")

_TRANSFER_REASON = (f"CASE WHEN data_kind <> 'object' THEN 'not_object' "
                    f"WHEN {_bad('account')} OR {_bad('p_from')} OR {_bad('p_to')} THEN 'bad_name' "
                    f"ELSE {_T_REASON} END")
_TOKEN_REASON = (f"CASE WHEN data_kind <> 'object' THEN 'not_object' "
                 f"WHEN {_bad('account')} OR {_bad('p_issuer')} THEN 'bad_name' ELSE {_C_REASON} END")


def _acct(x: str) -> str:
    return f"CASE WHEN {x} IS NULL THEN 0::DECIMAL(20,0) ELSE {_name_id(x)} END"


TRANSFERS_CTE = f"""
, tr AS (
  SELECT block_num, transaction_id, action_num, {_acct('account')} AS action_contract, name AS action_name,
         transaction_expiration, transaction_status, NULL::BIGINT AS close_block_num,
         {_acct('p_from')} AS from_account, {_acct('p_to')} AS to_account,
         {_T_AMOUNT} AS quantity, length({_T_FRAC})::INTEGER AS amount_scale, {_T_SYM} AS token_name,
         encode(p_memo) AS memo_utf8,
         CASE WHEN transaction_status = 0 THEN CAST(block_time AS DATE) ELSE DATE '1970-01-01' END AS day,
         block_time
  FROM act WHERE name = 'transfer' AND ({_TRANSFER_REASON}) IS NULL
),
pend AS (SELECT * FROM tr WHERE transaction_status IS DISTINCT FROM 0),
win AS (
  SELECT p.block_num, p.transaction_id, p.action_num, o.block_num AS o_block, o.transaction_status AS o_status,
         o.block_time AS o_time
  FROM pend p JOIN outc o ON o.transaction_id = p.transaction_id AND o.block_num >= p.block_num
  QUALIFY row_number() OVER (PARTITION BY p.block_num, p.transaction_id, p.action_num
                             ORDER BY o.block_num, o.transaction_status NULLS LAST) = 1
),
settled AS (
  SELECT t.block_num, t.transaction_id, t.action_num, t.action_contract, t.action_name,
         t.transaction_expiration,
         CASE WHEN w.o_block IS NULL THEN t.transaction_status ELSE w.o_status END AS transaction_status,
         CASE WHEN w.o_block IS NULL THEN t.close_block_num ELSE w.o_block END AS close_block_num,
         t.from_account, t.to_account, t.quantity, t.amount_scale, t.token_name, t.memo_utf8,
         CASE WHEN w.o_block IS NULL THEN t.day ELSE CAST(w.o_time AS DATE) END AS day
  FROM tr t LEFT JOIN win w USING (block_num, transaction_id, action_num)
)
"""

_TRANSFER_COLS = ("block_num, transaction_id, action_num, action_contract, action_name, transaction_expiration, "
                  "transaction_status, close_block_num, from_account, to_account, quantity, amount_scale, "
                  "token_name, memo_utf8, day")

BLOCK_FRONTIER_SQL = LEDGER_BASE + """
SELECT (SELECT cur FROM lim) AS cursor, f AS frontier,
       greatest(coalesce((SELECT max(block_num) FROM present) - f
                - (SELECT count(*) FROM present WHERE block_num > f), 0), 0) AS missing
FROM front
"""

RECEIPT_ROWS_SQL = LEDGER_BASE + """
SELECT block_num, position::INTEGER AS position, status, kind,
       lower(CASE kind WHEN 'full' THEN json_extract_string(r, '$.trx.id')
                       WHEN 'id' THEN json_extract_string(r, '$.trx') END) AS transaction_id,
       CASE WHEN kind = 'full' THEN
         (CASE WHEN json_type(r, '$.trx.transaction.actions') = 'ARRAY'
               THEN json_array_length(r, '$.trx.transaction.actions') ELSE 0 END)::INTEGER END AS n_actions
FROM rcpt
"""

ACTION_ROWS_SQL = LEDGER_BASE + """
SELECT block_num, transaction_id, action_num, account, name, data_kind, transaction_status, transaction_expiration
FROM act
"""

OUTCOME_FACTS_SQL = LEDGER_BASE + "SELECT * FROM outc"

ACTION_REJECTS_SQL = LEDGER_BASE + f"""
SELECT block_num, transaction_id, action_num, action_name, reason FROM (
  SELECT block_num, transaction_id, action_num, name AS action_name, {_TRANSFER_REASON} AS reason
  FROM act WHERE name = 'transfer'
  UNION ALL
  SELECT block_num, transaction_id, action_num, name AS action_name, {_TOKEN_REASON} AS reason
  FROM act WHERE name = 'create'
) WHERE reason IS NOT NULL
"""

LEDGER_INGEST_SQL = LEDGER_BASE + TRANSFERS_CTE + f"SELECT {_TRANSFER_COLS} FROM tr"

LEDGER_SETTLE_SQL = LEDGER_BASE + TRANSFERS_CTE + f"SELECT {_TRANSFER_COLS} FROM settled"

TRANSFER_SETTLEMENT_SQL = LEDGER_BASE + TRANSFERS_CTE + """
SELECT block_num, transaction_id, action_num, o_block AS close_block_num, o_status AS new_status,
       CAST(o_time AS DATE) AS new_day
FROM win
"""

PENDING_TRANSFERS_SQL = LEDGER_BASE + TRANSFERS_CTE + """
SELECT block_num, transaction_id, action_num, transaction_status, token_name, quantity,
       (SELECT f FROM front) - block_num AS wait_blocks
FROM settled WHERE day = DATE '1970-01-01'
"""

CLOSED_DAYS_SQL = LEDGER_BASE + TRANSFERS_CTE + """
SELECT day, count(*) AS n_transfers FROM settled
WHERE day > DATE '1970-01-01' AND day < (SELECT max(day) FROM settled)
GROUP BY day
"""

TRANSFER_EXTRACT_SQL = LEDGER_BASE + TRANSFERS_CTE + f"""
SELECT {_id_name('action_contract')} AS account, token_name, count(*) AS n_transfers,
       count(*) FILTER (WHERE transaction_status IS DISTINCT FROM 0) AS n_pending,
       sum(quantity)::DECIMAL(38,18) AS total_quantity,
       count(*) FILTER (WHERE to_account = 0) AS n_missing_to,
       count(*) FILTER (WHERE memo_utf8 IS NULL) AS n_null_memo
FROM tr GROUP BY ALL
"""

ACCOUNT_CODES_SQL = LEDGER_BASE + f"""
, names AS (
  SELECT DISTINCT p_from AS name FROM act WHERE name = 'transfer' AND p_from IS NOT NULL
  UNION SELECT DISTINCT p_to FROM act WHERE name = 'transfer' AND p_to IS NOT NULL
)
SELECT name, {_name_id('name')} AS id,
       CASE WHEN {_name_id('name')} IS NOT NULL THEN {_id_name(_name_id('name'))} END AS decoded,
       {_round_trips('name')} AS round_trips
FROM names
"""

ASSET_SPLIT_SQL = LEDGER_BASE + f"""
, q AS (SELECT DISTINCT p_qty FROM act WHERE name = 'transfer' AND p_qty IS NOT NULL)
SELECT p_qty AS quantity_text,
       CASE WHEN ({_T_REASON}) IS NULL THEN {_T_AMOUNT} END AS amount,
       CASE WHEN ({_T_REASON}) IS NULL THEN length({_T_FRAC})::INTEGER END AS amount_scale,
       CASE WHEN ({_T_REASON}) IS NULL THEN {_T_SYM} END AS symbol,
       ({_T_REASON}) IS NULL AS valid
FROM q
"""

TOKEN_SETTLE_SQL = LEDGER_BASE + f"""
, tk AS (
  SELECT block_num, transaction_id, action_num, {_acct('account')} AS action_contract, name AS action_name,
         transaction_expiration, transaction_status, {_acct('p_issuer')} AS issuer,
         {_C_AMOUNT} AS maximum_supply, length({_C_FRAC})::INTEGER AS amount_scale, {_C_SYM} AS token_name
  FROM act WHERE name = 'create' AND ({_TOKEN_REASON}) IS NULL
),
w AS (
  SELECT t.block_num, t.transaction_id, t.action_num, o.block_num AS o_block, o.transaction_status AS o_status
  FROM tk t JOIN outc o ON o.transaction_id = t.transaction_id AND o.block_num >= t.block_num
       AND o.transaction_status <> t.transaction_status
  QUALIFY row_number() OVER (PARTITION BY t.block_num, t.transaction_id, t.action_num
                             ORDER BY o.block_num, o.transaction_status) = 1
)
SELECT t.block_num, t.transaction_id, t.action_num, t.action_contract, t.action_name, t.transaction_expiration,
       coalesce(w.o_status, t.transaction_status) AS transaction_status, w.o_block AS close_block_num,
       t.issuer, t.maximum_supply, t.amount_scale, t.token_name,
       0::DECIMAL(38,22) AS usd_rate, 0::DECIMAL(22,12) AS eos_rate
FROM tk t LEFT JOIN w USING (block_num, transaction_id, action_num)
"""

SETTLEMENT_PAGES_SQL = LEDGER_BASE + TRANSFERS_CTE + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY o_time, block_num, transaction_id, action_num)::INTEGER AS page_row,
         block_num, transaction_id, action_num, o_time AS settled_at, o_status AS new_status
  FROM win
) WHERE page_row <= 10000
"""

OUTCOME_PURGE_SQL = LEDGER_BASE + """
, ranked AS (
  SELECT block_num, row_number() OVER (ORDER BY block_num) AS rn, count(*) OVER () AS n FROM outc
),
through AS (
  SELECT (min(block_num) FILTER (WHERE rn = (n + 1) // 2) + min(block_num) FILTER (WHERE rn = (n + 2) // 2)) // 2
         AS b FROM ranked
)
SELECT * FROM outc WHERE (SELECT b FROM through) IS NULL OR block_num > (SELECT b FROM through)
"""
