"""Results of the balance and user jobs stated as DuckDB SQL over the raw tables."""

from ledgerflow.operators.catalog_sql import CATALOG_CONTRACTS_SQL
from ledgerflow.operators.ledger_sql import LEDGER_SETTLE_SQL

ACCOUNT_BALANCES_SQL = f"""
WITH executed AS (SELECT * FROM ({LEDGER_SETTLE_SQL}) WHERE transaction_status = 0),
sides AS (
    SELECT day, to_account AS account, action_contract, token_name, quantity AS received, 0 AS sent FROM executed
    UNION ALL
    SELECT day, from_account, action_contract, token_name, 0, quantity FROM executed
),
days AS (
    SELECT day, account, action_contract, token_name, sum(received) AS received, sum(sent) AS sent
    FROM sides GROUP BY ALL
)
SELECT *, sum(received - sent) OVER (PARTITION BY account, action_contract, token_name ORDER BY day) AS balance
FROM days
"""

# Distinct uses of each dapp by account and week; account 0 is a missing name.
USER_WEEKS_SQL = f"""
SELECT DISTINCT dapp_id, from_account AS user_account, date_trunc('week', day)::DATE AS week
FROM ({LEDGER_SETTLE_SQL}) JOIN ({CATALOG_CONTRACTS_SQL}) ON to_account = contract
WHERE transaction_status = 0 AND from_account <> 0
"""

DAPP_RETENTION_SQL = f"""
WITH cohorts AS (
    SELECT *, min(week) OVER (PARTITION BY dapp_id, user_account) AS cohort_week FROM ({USER_WEEKS_SQL})
),
sizes AS (SELECT dapp_id, cohort_week, count(DISTINCT user_account) AS cohort_size FROM cohorts GROUP BY ALL)
SELECT dapp_id, cohort_week, ((week - cohort_week) // 7)::INT AS week_offset, count(*) AS users, any_value(cohort_size)
FROM cohorts JOIN sizes USING (dapp_id, cohort_week)
GROUP BY dapp_id, cohort_week, week
"""

CONTRACT_OVERLAP_SQL = f"""
WITH users AS (
    SELECT DISTINCT to_account AS contract, from_account AS user_account FROM ({LEDGER_SETTLE_SQL})
    WHERE transaction_status = 0 AND from_account <> 0 AND to_account IN (SELECT contract FROM ({CATALOG_CONTRACTS_SQL}))
),
totals AS (SELECT contract, count(*) AS n FROM users GROUP BY contract),
pairs AS (
    SELECT a.contract AS contract_a, b.contract AS contract_b, count(*) AS shared
    FROM users a JOIN users b ON a.user_account = b.user_account AND a.contract < b.contract GROUP BY ALL
)
SELECT contract_a, contract_b, x.n, y.n, shared, shared / (x.n + y.n - shared)
FROM pairs JOIN totals x ON x.contract = contract_a JOIN totals y ON y.contract = contract_b
"""
