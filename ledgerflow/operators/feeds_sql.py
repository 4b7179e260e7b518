"""DuckDB statements that state the price, endpoint and batch-log queries' results."""

from ledgerflow.operators.ledger_sql import TOKEN_SETTLE_SQL, _id_name
from ledgerflow.sources.nodes import MAIN_CHAIN_ID

_EXACT = ("CASE WHEN TRY_CAST(TRY_CAST(json_extract_string({j}, '{p}') AS DECIMAL(38,18)) AS {t}) "
          "= TRY_CAST(json_extract_string({j}, '{p}') AS DECIMAL(38,18)) "
          "THEN TRY_CAST(json_extract_string({j}, '{p}') AS {t}) END")


def _exact(j: str, path: str, target: str) -> str:
    return _EXACT.format(j=j, p=path, t=target)


PRICE_BASE = f"""
WITH good AS (
  SELECT fetch_id, snapshot_id, feed, body::JSON AS j FROM price_feed WHERE http_status = 200 AND json_valid(body)
),
base AS (
  SELECT snapshot_id, 'eosio.token' AS contract, 'EOS' AS symbol, 1::DECIMAL(22,12) AS eos_rate,
         {_exact('j', '$.data.EOS.quote.USD.price', 'DECIMAL(15,10)')} AS usd_price
  FROM good WHERE feed = 'base'
),
pairs AS (
  SELECT snapshot_id, position::INTEGER AS position, json_extract_string(e, '$.contract') AS contract,
         upper(json_extract_string(e, '$.currency')) AS symbol, {_exact('e', '$.last', 'DECIMAL(22,12)')} AS eos_rate
  FROM (SELECT snapshot_id, position, json_extract(j, '$.data[' || position || ']') AS e
        FROM (SELECT snapshot_id, j, unnest(range(json_array_length(j, '$.data')::BIGINT)) AS position
              FROM good WHERE feed = 'pairs' AND json_type(j, '$.data') = 'ARRAY'))
  WHERE ends_with(json_extract_string(e, '$.symbol'), '-eos')
),
tokens AS (
  SELECT snapshot_id, position::INTEGER AS position, json_extract_string(e, '$.code') AS contract,
         upper(json_extract_string(e, '$.symbol')) AS symbol,
         {_exact('e', '$.summary.last_price', 'DECIMAL(22,12)')} AS eos_rate
  FROM (SELECT snapshot_id, position, json_extract(j, '$[' || position || ']') AS e
        FROM (SELECT snapshot_id, j, unnest(range(json_array_length(j)::BIGINT)) AS position
              FROM good WHERE feed = 'tokens' AND json_type(j) = 'ARRAY'))
),
complete AS (
  SELECT snapshot_id FROM price_feed GROUP BY snapshot_id
  HAVING bool_and(http_status = 200 AND json_valid(body))
     AND count(DISTINCT feed) FILTER (WHERE feed IN ('base', 'pairs', 'tokens')) = 3
),
quotes AS (
  SELECT snapshot_id, 0 AS priority, 0 AS position, contract, symbol, eos_rate FROM base
  UNION ALL SELECT snapshot_id, 1, position, contract, symbol, eos_rate FROM pairs
  UNION ALL SELECT snapshot_id, 2, position, contract, symbol, eos_rate FROM tokens
),
best AS (
  SELECT q.snapshot_id, q.contract, q.symbol, q.eos_rate,
         CAST(q.eos_rate * b.usd_price AS DECIMAL(38,22)) AS usd_rate,
         CASE q.priority WHEN 0 THEN 'base' WHEN 1 THEN 'pairs' ELSE 'tokens' END AS source
  FROM quotes q LEFT JOIN (SELECT DISTINCT ON (snapshot_id) snapshot_id, usd_price FROM base) b USING (snapshot_id)
  WHERE q.eos_rate IS NOT NULL AND q.snapshot_id IN (SELECT snapshot_id FROM complete)
  QUALIFY row_number() OVER (PARTITION BY q.snapshot_id, q.contract, q.symbol ORDER BY q.priority, q.position) = 1
)
"""

BASE_QUOTE_SQL = PRICE_BASE + "SELECT * FROM base"
PAIR_TICKERS_SQL = PRICE_BASE + "SELECT * FROM pairs"
TOKEN_TICKERS_SQL = PRICE_BASE + "SELECT * FROM tokens"
BEST_PRICES_SQL = PRICE_BASE + "SELECT * FROM best"

PROBE_CLASSES_SQL = f"""
SELECT probe_id, url, coalesce(http_status BETWEEN 200 AND 299, false) AS answered,
       coalesce(http_status BETWEEN 200 AND 299, false) AND coalesce(contains(body, 'last_irreversible_block_num'), false)
         AS success,
       coalesce(http_status BETWEEN 200 AND 299, false) AND (
         coalesce(contains(body, '"chain_id":"{MAIN_CHAIN_ID}"'), false)
         OR coalesce(CASE WHEN json_valid(body) THEN json_extract_string(body, '$.chain_id') END = '{MAIN_CHAIN_ID}', false)
       ) AS main_net
FROM node_probes
"""

CHAIN_HEAD_SQL = f"""
WITH c AS ({PROBE_CLASSES_SQL}),
p AS (
  SELECT n.url, n.probed_at, n.probe_id,
         CASE WHEN json_valid(n.body) THEN TRY_CAST(json_extract_string(n.body, '$.last_irreversible_block_num') AS BIGINT) END AS lib
  FROM node_probes n JOIN c USING (probe_id) WHERE c.main_net
),
latest AS (
  SELECT url, lib FROM p WHERE lib IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY probed_at DESC, probe_id DESC) = 1
),
per_url AS (
  SELECT u.url, coalesce(l.lib, -1) AS last_irreversible FROM (SELECT DISTINCT url FROM node_probes) u
  LEFT JOIN latest l USING (url)
)
SELECT url, last_irreversible, (SELECT max(last_irreversible) FROM per_url) AS head FROM per_url
"""

ELIGIBLE_NODES_SQL = f"SELECT url, last_irreversible FROM ({CHAIN_HEAD_SQL}) WHERE last_irreversible > 1"

ENDPOINT_URLS_SQL = """
WITH d AS (
  SELECT body::JSON AS j FROM node_directory WHERE json_valid(body) AND json_type(body::JSON) = 'ARRAY'
  QUALIFY fetch_id = max(fetch_id) OVER ()
),
e AS (SELECT json_extract(j, '$[' || i || ']') AS e FROM (SELECT j, unnest(range(json_array_length(j)::BIGINT)) AS i FROM d)),
n AS (
  SELECT json_extract(e, '$.nodes[' || k || ']') AS n
  FROM (SELECT e, unnest(range(coalesce(json_array_length(e, '$.nodes'), 0)::BIGINT)) AS k FROM e
        WHERE coalesce(TRY_CAST(json_extract(e, '$.isNode') AS BOOLEAN), false))
)
SELECT DISTINCT url FROM (
  SELECT 'http://' || json_extract_string(n, '$.http_server_address') AS url FROM n
  WHERE length(json_extract_string(n, '$.http_server_address')) > 0
  UNION ALL
  SELECT 'https://' || json_extract_string(n, '$.https_server_address') FROM n
  WHERE length(json_extract_string(n, '$.https_server_address')) > 0
)
"""

NODE_SCORES_SQL = """
SELECT id, url,
       CASE WHEN success_count = 0 THEN 10000.0 ELSE elapsed_milliseconds / success_count END::DOUBLE AS velocity,
       CASE WHEN success_count + fail_count = 0 THEN -1.0
            ELSE success_count / (success_count + fail_count) END::DOUBLE AS durability
FROM node_registry
"""

INGEST_REPORT_SQL = """
WITH s AS (SELECT *, epoch_us(ended) - epoch_us(started) AS us FROM batch_log)
SELECT seq, kind, us / 1e6 AS seconds, from_block,
       CASE WHEN kind = 'download' THEN from_block + n END AS to_block,
       CASE WHEN us <> 0 AND error IS NULL THEN n / (us / 1e6) END AS per_second, error,
       (SELECT max(from_block + n) FROM batch_log WHERE kind = 'download' AND error IS NULL) AS cursor
FROM s
"""

RECENT_BATCHES_SQL = """
SELECT (row_number() OVER (ORDER BY seq))::INTEGER AS position, seq, kind, started, ended, from_block, n, error
FROM (SELECT * FROM batch_log ORDER BY seq DESC LIMIT 100)
"""

PRICE_REFRESH_SQL = f"""
WITH tk AS ({TOKEN_SETTLE_SQL}),
best AS ({BEST_PRICES_SQL}),
latest AS (
  SELECT contract, symbol, arg_max(eos_rate, snapshot_id) AS new_eos, arg_max(usd_rate, snapshot_id) AS new_usd
  FROM best GROUP BY contract, symbol
)
SELECT t.block_num, t.transaction_id, t.action_num, t.action_contract, t.action_name, t.transaction_expiration,
       t.transaction_status, t.close_block_num, t.issuer, t.maximum_supply, t.amount_scale, t.token_name,
       coalesce(l.new_usd, t.usd_rate)::DECIMAL(38,22) AS usd_rate,
       coalesce(l.new_eos, t.eos_rate)::DECIMAL(22,12) AS eos_rate
FROM tk t LEFT JOIN latest l ON l.contract = {_id_name('t.action_contract')} AND l.symbol = t.token_name
"""
