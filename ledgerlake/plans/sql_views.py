"""Plain-SQL statements of the loaded tables, used as independent test oracles.

Each constant is a list of common table expressions over the raw feed
tables (``posting``, ``account_version``, ``opening_balance``,
``exchange_rate``, ``currency_version``, ``ledger_account``). Query modules
append a final SELECT. The statements are written for DuckDB and use
brute-force formulations (pairwise EXISTS, recursive CTEs) rather than the
window rewrites the Spark jobs use, so the two can be compared.
"""

# Loaded account versions with their status (first failing rule, else ok).
ACCOUNTS_CTE = """
acc_latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY data_actual_date, account_rk
                                 ORDER BY line_no DESC) AS rn
    FROM account_version) WHERE rn = 1
), acc_rule AS (
  SELECT *, CASE
      WHEN data_actual_end_date IS NULL OR currency_code IS NULL THEN 'null_field'
      WHEN data_actual_end_date < data_actual_date THEN 'bad_interval'
      WHEN NOT regexp_full_match(account_number, '[0-9]{20}') THEN 'bad_number'
      WHEN char_type NOT IN ('А', 'П') THEN 'bad_type'
      WHEN NOT regexp_full_match(currency_code, '[0-9]{3}') THEN 'bad_code'
    END AS rule
  FROM acc_latest
), accounts AS (
  SELECT a.data_actual_date, a.data_actual_end_date, a.account_rk, a.account_number,
         a.char_type, a.currency_rk, a.currency_code, a.load_date,
         COALESCE(a.rule, CASE WHEN EXISTS (
             SELECT 1 FROM acc_rule b
             WHERE b.rule IS NULL AND b.account_rk = a.account_rk
               AND b.data_actual_date <> a.data_actual_date
               AND b.data_actual_date <= a.data_actual_end_date
               AND a.data_actual_date <= b.data_actual_end_date) THEN 'overlap' END,
           'ok') AS status
  FROM acc_rule a
), ok_accounts AS (
  SELECT * FROM accounts WHERE status = 'ok'
)"""

# Posting table: per-file sums, the first file per key wins.
POSTINGS_CTE = """
posting_files AS (
  SELECT oper_date, credit_account_rk, debet_account_rk, load_date,
         SUM(credit_amount) AS credit_amount, SUM(debet_amount) AS debet_amount
  FROM posting GROUP BY ALL
), postings AS (
  SELECT oper_date, credit_account_rk, debet_account_rk,
         CAST(credit_amount AS DECIMAL(23,8)) AS credit_amount,
         CAST(debet_amount AS DECIMAL(23,8)) AS debet_amount
  FROM posting_files p
  WHERE load_date = (SELECT MIN(q.load_date) FROM posting_files q
                     WHERE q.oper_date = p.oper_date
                       AND q.credit_account_rk = p.credit_account_rk
                       AND q.debet_account_rk = p.debet_account_rk)
)"""

# Rate table (first line per key) and its effective, non-overlapping versions.
RATES_CTE = """
rates AS (
  SELECT data_actual_date, data_actual_end_date, currency_rk, reduced_cource, code_iso_num
  FROM (SELECT *, row_number() OVER (PARTITION BY data_actual_date, currency_rk
                                     ORDER BY line_no) AS rn FROM exchange_rate)
  WHERE rn = 1
), closure AS (
  SELECT currency_rk, data_actual_date AS valid_from,
         CASE WHEN nxt IS NULL THEN data_actual_end_date
              WHEN data_actual_end_date IS NULL THEN nxt - 1
              ELSE least(data_actual_end_date, nxt - 1) END AS valid_to,
         reduced_cource
  FROM (SELECT *, lead(data_actual_date) OVER (PARTITION BY currency_rk
                                               ORDER BY data_actual_date) AS nxt FROM rates)
)"""

# Loaded opening balances: parsed date, last line per key.
BALANCES_CTE = """
balance_parsed AS (
  SELECT CASE WHEN regexp_full_match(on_date, '[0-9]{2}\\.[0-9]{2}\\.[0-9]{4}')
                THEN try_strptime(on_date, '%d.%m.%Y')::DATE
              WHEN regexp_full_match(on_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(on_date, '%Y-%m-%d')::DATE END AS on_date,
         account_rk, currency_rk, balance_out, line_no
  FROM opening_balance
), balances AS (
  SELECT on_date, account_rk, currency_rk, balance_out FROM (
    SELECT *, row_number() OVER (PARTITION BY on_date, account_rk ORDER BY line_no DESC) AS rn
    FROM balance_parsed WHERE on_date IS NOT NULL) WHERE rn = 1
)"""

# Corrected turnover over 2018-01-01 .. 2018-03-31.
TURNOVER_CTE = """
legs AS (
  SELECT oper_date AS on_date, credit_account_rk AS account_rk, credit_amount AS credit,
         CAST(NULL AS DECIMAL(23,8)) AS debet FROM postings
  UNION ALL
  SELECT oper_date, debet_account_rk, NULL, debet_amount FROM postings
), valued AS (
  SELECT l.on_date, l.account_rk, l.credit, l.debet,
         COALESCE(r.reduced_cource, 1) AS rate
  FROM legs l
  JOIN ok_accounts a ON a.account_rk = l.account_rk
   AND l.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
  LEFT JOIN closure r ON r.currency_rk = a.currency_rk AND l.on_date >= r.valid_from
   AND (r.valid_to IS NULL OR l.on_date <= r.valid_to)
  WHERE l.on_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
), turnover AS (
  SELECT on_date, account_rk,
         CAST(SUM(credit) AS DECIMAL(23,8)) AS credit_amount,
         CAST(ROUND(SUM(credit * rate), 8) AS DECIMAL(23,8)) AS credit_amount_rub,
         CAST(SUM(debet) AS DECIMAL(23,8)) AS debet_amount,
         CAST(ROUND(SUM(debet * rate), 8) AS DECIMAL(23,8)) AS debet_amount_rub
  FROM valued GROUP BY on_date, account_rk
)"""

# Corrected balances, stepped one day at a time by a recursive CTE.
BALANCE_CTE = """
spine AS (
  SELECT CAST(d AS DATE) AS on_date, a.account_rk, a.char_type, a.currency_rk
  FROM ok_accounts a,
       generate_series(CAST(greatest(a.data_actual_date, DATE '2018-01-01') AS TIMESTAMP),
                       CAST(least(a.data_actual_end_date, DATE '2018-03-31') AS TIMESTAMP),
                       INTERVAL 1 DAY) AS g(d)
), seed AS (
  SELECT * FROM balances WHERE on_date = DATE '2017-12-31'
), moved AS (
  SELECT s.on_date, s.account_rk, s.currency_rk,
         CASE WHEN s.char_type = 'А' THEN 1 ELSE -1 END
           * (COALESCE(t.debet_amount, 0) - COALESCE(t.credit_amount, 0)) AS mv
  FROM spine s LEFT JOIN turnover t ON t.account_rk = s.account_rk AND t.on_date = s.on_date
), roll AS (
  SELECT m.on_date, m.account_rk, m.currency_rk,
         CAST(COALESCE(CASE WHEN m.on_date = DATE '2018-01-01' THEN sd.balance_out END, 0)
              + m.mv AS DECIMAL(23,8)) AS balance_out
  FROM moved m
  LEFT JOIN seed sd ON sd.account_rk = m.account_rk
  WHERE NOT EXISTS (SELECT 1 FROM spine p WHERE p.account_rk = m.account_rk
                    AND p.on_date = m.on_date - 1)
  UNION ALL
  SELECT m.on_date, m.account_rk, m.currency_rk,
         CAST(r.balance_out + m.mv AS DECIMAL(23,8))
  FROM roll r JOIN moved m ON m.account_rk = r.account_rk AND m.on_date = r.on_date + 1
), balance_rows AS (
  SELECT on_date, account_rk, currency_rk, balance_out FROM seed
  UNION ALL
  SELECT on_date, account_rk, currency_rk, balance_out FROM roll
), balance_mart AS (
  SELECT b.on_date, b.account_rk, b.currency_rk, b.balance_out,
         CAST(ROUND(b.balance_out * COALESCE(r.reduced_cource, 1), 8) AS DECIMAL(23,8))
           AS balance_out_rub
  FROM balance_rows b
  LEFT JOIN closure r ON r.currency_rk = b.currency_rk AND b.on_date >= r.valid_from
   AND (r.valid_to IS NULL OR b.on_date <= r.valid_to)
)"""


# Loaded chart of accounts: one row per (ledger_account, start_date), the later
# feed line winning (DuckDB numbers rows of a plain scan in file order).
LEDGER_CTE = """
ledger_lines AS (
  SELECT *, row_number() OVER () AS pos FROM ledger_account
), ledger_rows AS (
  SELECT * EXCLUDE (pos, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ledger_account, start_date ORDER BY pos DESC) AS rn
    FROM ledger_lines) WHERE rn = 1
)"""


def with_ctes(*parts: str) -> str:
    """Join CTE fragments into one WITH RECURSIVE clause."""
    return "WITH RECURSIVE " + ",".join(parts)


MART_VIEWS = with_ctes(ACCOUNTS_CTE, POSTINGS_CTE, RATES_CTE, BALANCES_CTE, TURNOVER_CTE,
                       BALANCE_CTE, LEDGER_CTE)


# Parity mode: the procedures' own joins, copies included.
AS_WRITTEN_CTE = """
aw_rates AS (SELECT * FROM rates WHERE data_actual_end_date IS NOT NULL),
aw_legs AS (
  SELECT p.oper_date AS on_date, p.credit_account_rk AS label, p.credit_account_rk AS side_rk,
         p.credit_amount AS credit, CAST(NULL AS DECIMAL(23,8)) AS debet FROM postings p
  UNION ALL
  SELECT p.oper_date, p.credit_account_rk, p.debet_account_rk, NULL, p.debet_amount
  FROM postings p
), aw_turnover AS (
  SELECT l.on_date, l.label AS account_rk,
         CAST(SUM(l.credit) AS DECIMAL(23,8)) AS credit_amount,
         CAST(ROUND(SUM(l.credit * COALESCE(r.reduced_cource, 1)), 8) AS DECIMAL(23,8))
           AS credit_amount_rub,
         CAST(SUM(l.debet) AS DECIMAL(23,8)) AS debet_amount,
         CAST(ROUND(SUM(l.debet * COALESCE(r.reduced_cource, 1)), 8) AS DECIMAL(23,8))
           AS debet_amount_rub
  FROM aw_legs l
  JOIN accounts a ON a.account_rk = l.side_rk
   AND l.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
   AND date_trunc('month', a.data_actual_date) = date_trunc('month', l.on_date)
  LEFT JOIN aw_rates r ON r.currency_rk = a.currency_rk
   AND l.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
  WHERE l.on_date BETWEEN DATE '2018-01-01' AND DATE '{hi}'
  GROUP BY l.on_date, l.label
), aw_vday AS (
  SELECT CAST(g.d AS DATE) AS on_date, a.account_rk, a.char_type, a.currency_rk
  FROM accounts a,
       generate_series(CAST(greatest(a.data_actual_date, DATE '2018-01-01') AS TIMESTAMP),
                       CAST(least(a.data_actual_end_date, DATE '{hi}') AS TIMESTAMP),
                       INTERVAL 1 DAY) AS g(d)
  WHERE a.data_actual_end_date IS NOT NULL
), aw_balance AS (
  SELECT b.on_date, b.account_rk, b.currency_rk, b.balance_out,
         CAST(ROUND(b.balance_out * COALESCE(r.reduced_cource, 1), 8) AS DECIMAL(23,8))
           AS balance_out_rub
  FROM balances b LEFT JOIN aw_rates r ON r.currency_rk = b.currency_rk
   AND b.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
  WHERE b.on_date = DATE '2017-12-31'
  UNION ALL
  SELECT v.on_date, v.account_rk, CAST(NULL AS BIGINT),
         CAST(COALESCE(p.balance_out, 0)
              + CASE v.char_type WHEN 'А' THEN 1 WHEN 'П' THEN -1 END
                * (COALESCE(t.debet_amount, 0) - COALESCE(t.credit_amount, 0))
              AS DECIMAL(23,8)),
         CAST(ROUND(CAST(COALESCE(p.balance_out, 0)
              + CASE v.char_type WHEN 'А' THEN 1 WHEN 'П' THEN -1 END
                * (COALESCE(t.debet_amount, 0) - COALESCE(t.credit_amount, 0))
              AS DECIMAL(23,8)) * COALESCE(r.reduced_cource, 1), 8) AS DECIMAL(23,8))
  FROM aw_vday v
  LEFT JOIN aw_balance p ON p.account_rk = v.account_rk AND p.on_date = v.on_date - 1
  LEFT JOIN aw_turnover t ON t.account_rk = v.account_rk AND t.on_date = v.on_date
  LEFT JOIN aw_rates r ON r.currency_rk = v.currency_rk
   AND v.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
  WHERE v.on_date = (SELECT MAX(on_date) + 1 FROM aw_balance)
)"""


def as_written_views(hi: str) -> str:
    """Loaded tables plus the parity-mode marts up to ``hi`` (ISO date)."""
    return with_ctes(ACCOUNTS_CTE, POSTINGS_CTE, RATES_CTE, BALANCES_CTE,
                     AS_WRITTEN_CTE.replace("{hi}", hi), LEDGER_CTE)
