"""Reference SQL (DuckDB dialect) stating what the core jobs return.

The tests run these statements in DuckDB over the same Parquet tables,
registered as views under their table names, and compare the rows with the
Spark jobs. The SQL is written independently of the Spark code: ids rank over
the whole content group, rates use DuckDB's ``ASOF JOIN``, categories use
``arg_min``, and tagging joins rules to rows.
"""

from __future__ import annotations

_DMY = r"'^\d{1,2}\.\d{1,2}\.\d{4}'"


def _dmy_date(col: str) -> str:
    return f"CAST(try_strptime(NULLIF(regexp_extract({col}, {_DMY}, 0), ''), '%d.%m.%Y') AS DATE)"


def _space_trim(col: str) -> str:
    return f"regexp_replace({col}, '^ +| +$', '', 'g')"


def _hash(fields: list[str]) -> str:
    parts = ", ".join(f"coalesce(CAST({f} AS VARCHAR), chr(30))" for f in fields)
    return f"sha256(concat_ws(chr(31), {parts}))"


_PB_FIELDS = ["op_date", "op_time", "category_text", "card", "description", "amount_text", "currency_text"]
_ALFA_FIELDS = ["op_date", "acc", "purpose", "amount_text"]
_CS_FIELDS = ["own_account", "processing_date", "partner_name", "partner_iban", "bic_swift", "partner_account",
              "bank_code", "amount_text", "currency", "variable_symbol", "transaction_type", "message_for_me",
              "message_for_recipient", "note", "category", "card_location"]


def _ided(table: str, source: str, fields: list[str]) -> str:
    return f"""
{source}_d AS (SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY src_file, line_no) = 1),
{source}_i AS (
  SELECT *, '{source}-' || h || '-' || CAST(row_number() OVER (PARTITION BY h ORDER BY src_file, line_no) AS VARCHAR) AS id
  FROM (SELECT *, {_hash(fields)} AS h FROM {source}_d)),"""


_CS_OPERATION = " || ".join(
    f"'{label}: ' || coalesce({col}, 'null!') || '; '" for label, col in [
        ("Partner Name", "partner_name"), ("Partner Account Number", "partner_account"),
        ("Transaction Type", "transaction_type"), ("Message for me", "message_for_me"),
        ("Message for recipient", "message_for_recipient"), ("Category", "category"),
        ("Card Location", "card_location"), ("Note", "note")])

# Parsed lines of every source (accepted and rejected) in one relation `parsed`,
# with canonical columns, loaded_at, raw_date and raw_amount.
PARSED_LINES_CTES = (
    "WITH RECURSIVE" + _ided("pb_lines", "pb", _PB_FIELDS) + f"""
pb_p AS (
  SELECT *, {_dmy_date('op_date')} AS d,
         regexp_extract(op_time, '^(\\d{{1,2}}):(\\d{{2}})', 1) AS hh,
         regexp_extract(op_time, '^(\\d{{1,2}}):(\\d{{2}})', 2) AS mi,
         regexp_replace({_space_trim('amount_text')}, '[^\\x00-\\x7F]', '', 'g') AS a_orig
  FROM pb_i),
pb_c AS (
  SELECT src_file, line_no, id,
         CASE WHEN d IS NULL THEN NULL
              WHEN hh <> '' AND CAST(hh AS INT) < 24 AND CAST(mi AS INT) < 60
                THEN CAST(d AS TIMESTAMP) + to_minutes(CAST(hh AS INT) * 60 + CAST(mi AS INT))
              ELSE CAST(d AS TIMESTAMP) END AS date_time,
         coalesce(NULLIF(regexp_extract(card, '\\*{{4}}(\\d{{4}})', 1), ''), 'UNKNOWN') AS account,
         TRY_CAST(replace(a_orig, ',', '.') AS DECIMAL(18,2)) AS amount,
         description AS operation,
         CASE currency_text WHEN 'дол' THEN 'USD' WHEN 'долл' THEN 'USD' WHEN 'євро' THEN 'EUR'
              WHEN 'евро' THEN 'EUR' WHEN 'грн' THEN 'UAH' ELSE currency_text END AS currency,
         'pb' AS source, op_time AS time, a_orig AS amount_orig, card AS account_orig,
         {_space_trim('category_text')} AS raw_category, loaded_at, op_date AS raw_date, amount_text AS raw_amount
  FROM pb_p),""" + _ided("alfa_lines", "alfa", _ALFA_FIELDS) + f"""
alfa_c AS (
  SELECT src_file, line_no, id, CAST({_dmy_date('op_date')} AS TIMESTAMP) AS date_time, acc AS account,
         CASE WHEN amount_text IS NULL THEN CAST(0 AS DECIMAL(18,2))
              ELSE TRY_CAST(replace(regexp_replace(regexp_extract(amount_text, '^[^,]*(,[^ ]*)?', 0),
                                                   '[^0-9,\\-]', '', 'g'), ',', '.') AS DECIMAL(18,2)) END AS amount,
         purpose AS operation, 'UAH' AS currency, 'alfa' AS source, '00:00:00' AS time,
         amount_text AS amount_orig, acc AS account_orig, 'none' AS raw_category,
         loaded_at, op_date AS raw_date, amount_text AS raw_amount
  FROM alfa_i),""" + _ided("cs_lines", "cs", _CS_FIELDS) + f"""
cs_c AS (
  SELECT src_file, line_no, id,
         CASE WHEN processing_date IS NULL THEN TIMESTAMP '1970-01-01 00:00:00'
              ELSE CAST({_dmy_date('processing_date')} AS TIMESTAMP) END AS date_time,
         own_account AS account,
         TRY_CAST({_space_trim("replace(amount_text, ',', '')")} AS DECIMAL(18,2)) AS amount,
         {_CS_OPERATION} AS operation, currency, 'cs' AS source, '00:00:00' AS time,
         amount_text AS amount_orig, own_account AS account_orig, category AS raw_category,
         loaded_at, processing_date AS raw_date, amount_text AS raw_amount
  FROM cs_i),
sheet_x AS (
  SELECT f.fetch_id, f.fetched_at, CAST(u.i - 1 AS INTEGER) AS position, json_extract(f.payload, '$[' || CAST(u.i - 1 AS VARCHAR) || ']') AS r
  FROM sheet_feed f, LATERAL (SELECT unnest(range(1, CAST(json_array_length(f.payload) AS BIGINT) + 1)) AS i) u
  WHERE json_valid(f.payload) AND json_type(f.payload) = 'ARRAY'),
sheet_r AS (
  SELECT fetch_id, fetched_at, position, TRY_CAST(r->>'id' AS BIGINT) AS rid, r->>'amount' AS amount_text,
         r->>'category' AS category, r->>'source' AS source, r->>'tags' AS tags, r->>'date' AS date,
         r->>'reportDate' AS reportDate
  FROM sheet_x),
sheet_k AS (
  SELECT * FROM sheet_r
  QUALIFY rid IS NULL OR row_number() OVER (PARTITION BY rid ORDER BY fetch_id, position) = 1),
sheet_n AS (
  SELECT *, row_number() OVER (ORDER BY fetch_id, position) AS n,
         -TRY_CAST(amount_text AS DECIMAL(18,2)) AS amount, concat_ws(':', source, category) AS operation
  FROM sheet_k),
sheet_c AS (
  SELECT 'sheet_feed:' || CAST(fetch_id AS VARCHAR) AS src_file, position AS line_no,
         'spreadsheets-' || CAST(n AS VARCHAR) AS id,
         CAST(CAST(try_strptime(NULLIF(regexp_extract(date, '^\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}', 0), ''), '%Y-%m-%d') AS DATE)
              AS TIMESTAMP) AS date_time,
         'spreadsheets' AS account, amount, operation, 'UAH' AS currency, 'spreadsheets' AS source,
         '00:00:00' AS time, CAST(amount AS VARCHAR) AS amount_orig, 'spreadsheets' AS account_orig,
         category AS raw_category, fetched_at AS loaded_at, date AS raw_date, amount_text AS raw_amount
  FROM sheet_n),
parsed AS (
  SELECT *, CAST(date_time AS DATE) AS date, amount AS amount_clean, amount AS amount_currency,
         CASE WHEN date_time IS NULL THEN 'bad_date' WHEN amount IS NULL THEN 'bad_amount' END AS reason
  FROM (SELECT * FROM pb_c UNION ALL BY NAME SELECT * FROM alfa_c UNION ALL BY NAME SELECT * FROM cs_c
        UNION ALL BY NAME SELECT * FROM sheet_c)),
tx AS (
  SELECT src_file, line_no, id, date_time, account, amount, operation, currency, source, date, time,
         amount_orig, amount_clean, amount_currency, account_orig, raw_category, loaded_at
  FROM parsed WHERE reason IS NULL),
rules AS (
  SELECT DISTINCT m.id AS rule_id, m.provider, coalesce(m.func, 'EQ') AS func, m.pattern, r.value AS tag
  FROM matchers m JOIN return_values r ON r.matcher_id = m.id),
rule_tags AS (
  SELECT t.src_file, t.line_no, list_sort(list(DISTINCT r.tag)) AS tags
  FROM tx t JOIN rules r ON r.provider = t.source
   AND ((r.func = 'EQ' AND t.operation = r.pattern)
     OR (r.func = 'CONTAINS' AND contains(t.operation, r.pattern))
     OR (r.func = 'REGEX' AND regexp_matches(t.operation, r.pattern)))
  GROUP BY ALL),
tagged0 AS (
  SELECT t.*, CASE WHEN t.source IN (SELECT provider FROM rules) THEN coalesce(rt.tags, CAST([] AS VARCHAR[]))
                   ELSE ['OTHER'] END AS tags
  FROM tx t LEFT JOIN rule_tags rt USING (src_file, line_no)),
cat_pick AS (
  SELECT t.src_file, t.line_no, arg_min(c.tag, (c.exclusive, c.priority)) AS category
  FROM (SELECT src_file, line_no, unnest(tags) AS tag FROM tagged0) t JOIN category_tags c ON c.tag = t.tag
  GROUP BY ALL),
tagged AS (
  SELECT t.*, coalesce(cp.category, 'OTHER') AS category
  FROM tagged0 t LEFT JOIN cat_pick cp USING (src_file, line_no)),
usable AS (SELECT *, CAST(date AS DATE) AS qday FROM fx_quotes WHERE rate > 0),
exact_q AS (SELECT asset, quote, qday, max(rate) AS rate FROM usable WHERE date = CAST(qday AS TIMESTAMP) GROUP BY ALL),
carry_q AS (SELECT asset, quote, qday, arg_max(rate, (date, rate)) AS rate FROM usable GROUP BY ALL),
tx_day AS (SELECT src_file, line_no, id, CAST(date_time AS DATE) AS day, currency, amount FROM tx)
"""
)

_CANONICAL = ("src_file, line_no, id, date_time, account, amount, operation, currency, source, date, time, "
              "amount_orig, amount_clean, amount_currency, account_orig, raw_category")


def _accepted(source: str) -> str:
    return PARSED_LINES_CTES + f"SELECT {_CANONICAL} FROM tx WHERE source = '{source}'"


NORMALIZED_PB = _accepted("pb")
NORMALIZED_ALFA = _accepted("alfa")
NORMALIZED_CS = _accepted("cs")
NORMALIZED_SHEET = _accepted("spreadsheets")
UNION_OF_SOURCES = PARSED_LINES_CTES + f"SELECT {_CANONICAL} FROM tx"
DEDUP_BY_ID = UNION_OF_SOURCES
REJECTED_LINES = PARSED_LINES_CTES + (
    "SELECT src_file, line_no, source, reason, raw_date, raw_amount FROM parsed WHERE reason IS NOT NULL")
TRANSACTION_IDS = PARSED_LINES_CTES + """
SELECT src_file, line_no, 'pb' AS source, id FROM pb_i
UNION ALL SELECT src_file, line_no, 'alfa', id FROM alfa_i
UNION ALL SELECT src_file, line_no, 'cs', id FROM cs_i"""
PREPARED_SHEET_RECORDS = PARSED_LINES_CTES + """
SELECT fetch_id, position, n, 'spreadsheets-' || CAST(n AS VARCHAR) AS id, amount, category, source, tags, date,
       reportDate, operation
FROM sheet_n"""
TAGS_BY_SOURCE = PARSED_LINES_CTES + f"SELECT {_CANONICAL}, tags FROM tagged0"
MAIN_CATEGORY = PARSED_LINES_CTES + f"SELECT {_CANONICAL}, tags, category FROM tagged"
TAGS_BY_PB_RULES = PARSED_LINES_CTES + f"""
, pb_tags AS (
  SELECT t.src_file, t.line_no, list_sort(list(DISTINCT r.tag)) AS tags
  FROM tx t JOIN rules r ON r.provider = 'pb'
   AND ((r.func = 'EQ' AND t.operation = r.pattern)
     OR (r.func = 'CONTAINS' AND contains(t.operation, r.pattern))
     OR (r.func = 'REGEX' AND regexp_matches(t.operation, r.pattern)))
  GROUP BY ALL)
SELECT {_CANONICAL}, coalesce(p.tags, CAST([] AS VARCHAR[])) AS tags FROM tx LEFT JOIN pb_tags p USING (src_file, line_no)"""
TAG_BRIDGE = PARSED_LINES_CTES + "SELECT DISTINCT id AS transaction_id, unnest(tags) AS value FROM tagged"
CATEGORY_CONFLICTS = PARSED_LINES_CTES + """
, hits AS (
  SELECT t.src_file, t.line_no, list(c.tag ORDER BY c.priority) AS hits
  FROM (SELECT src_file, line_no, unnest(tags) AS tag FROM tagged) t JOIN category_tags c ON c.tag = t.tag
  GROUP BY ALL)
SELECT id, source, operation, hits, category AS winner
FROM tagged JOIN hits USING (src_file, line_no) WHERE len(hits) >= 2"""
LOADED_RULES = """
SELECT DISTINCT m.id AS rule_id, m.provider, coalesce(m.func, 'EQ') AS func, m.pattern, r.value AS tag
FROM matchers m JOIN return_values r ON r.matcher_id = m.id"""
ORDERED_CATEGORIES = "SELECT priority, tag, exclusive FROM category_tags"
RULE_HITS = PARSED_LINES_CTES + """
SELECT m.id AS rule_id, m.provider,
       count(t.id) AS hits
FROM matchers m LEFT JOIN tx t ON t.source = m.provider
 AND ((coalesce(m.func, 'EQ') = 'EQ' AND t.operation = m.pattern)
   OR (m.func = 'CONTAINS' AND contains(t.operation, m.pattern))
   OR (m.func = 'REGEX' AND regexp_matches(t.operation, m.pattern)))
GROUP BY ALL"""

CLEAN_QUOTES = "SELECT DISTINCT date, asset, quote, rate, CAST(date AS DATE) AS day FROM fx_quotes WHERE rate > 0"
EXACT_RATE_EUR = PARSED_LINES_CTES + """
SELECT t.src_file, t.line_no, t.id, t.day, t.currency, t.amount, e.rate
FROM tx_day t LEFT JOIN exact_q e ON e.asset = 'EUR' AND e.quote = t.currency AND e.qday = t.day"""
ASOF_RATE_EUR = PARSED_LINES_CTES + """
SELECT t.src_file, t.line_no, t.id, t.day, t.currency, t.amount, c.rate
FROM tx_day t ASOF LEFT JOIN (SELECT * FROM carry_q WHERE asset = 'EUR') c
  ON c.quote = t.currency AND c.qday <= t.day"""


def _converted_cte() -> str:
    joins, cols = [], []
    for a in ["EUR", "USD", "CZK", "UAH", "BTC"]:
        k = a.lower()
        joins.append(f"""
  LEFT JOIN exact_q e_{k} ON e_{k}.asset = '{a}' AND e_{k}.quote = t.currency AND e_{k}.qday = t.day
  ASOF LEFT JOIN (SELECT * FROM carry_q WHERE asset = '{a}') c_{k} ON c_{k}.quote = t.currency AND c_{k}.qday <= t.day""")
        cols.append(f"CAST(t.amount AS DOUBLE) / CAST(coalesce(e_{k}.rate, c_{k}.rate) AS DOUBLE) AS {k}_amount")
    return (", converted AS (SELECT t.*, " + ", ".join(cols) + " FROM tx_day t" + "".join(joins) + ")\n")


FIVE_CURRENCY_AMOUNTS = PARSED_LINES_CTES + _converted_cte() + """
SELECT src_file, line_no, id, day, currency, amount, eur_amount, usd_amount, czk_amount, uah_amount, btc_amount
FROM converted"""


def _monthly(asset: str) -> str:
    x = f"c.{asset.lower()}_amount"
    return PARSED_LINES_CTES + _converted_cte() + f"""
SELECT CAST(date_trunc('month', c.day) AS DATE) AS month, g.category, count(*) AS tx_count,
       coalesce(-sum(CASE WHEN {x} < 0 THEN {x} END), 0) AS spend,
       coalesce(sum(CASE WHEN {x} > 0 THEN {x} END), 0) AS income,
       count(*) FILTER (WHERE {x} IS NULL) AS no_rate
FROM converted c JOIN tagged g USING (src_file, line_no)
GROUP BY ALL"""


MONTHLY_SPEND_EUR = _monthly("EUR")
MONTHLY_SPEND_USD = _monthly("USD")

LATEST_RATE_2023_06_30 = """
SELECT asset, quote, max(date) AS date, arg_max(rate, (date, rate)) AS rate
FROM fx_quotes WHERE rate > 0 AND CAST(date AS DATE) <= DATE '2023-06-30' GROUP BY ALL"""

RATE_CALENDAR = """
WITH usable AS (SELECT *, CAST(date AS DATE) AS qday FROM fx_quotes WHERE rate > 0),
horizon AS (SELECT CAST(max(date) AS DATE) + 1 AS h FROM fx_quotes),
pairs AS (SELECT asset, quote, min(qday) AS first_day FROM usable GROUP BY ALL),
days AS (SELECT p.asset, p.quote, CAST(unnest(range(p.first_day, (SELECT h FROM horizon) + 1, INTERVAL 1 DAY)) AS DATE) AS day
         FROM pairs p),
exact_q AS (SELECT asset, quote, qday, max(rate) AS rate FROM usable WHERE date = CAST(qday AS TIMESTAMP) GROUP BY ALL),
carry_q AS (SELECT asset, quote, qday, arg_max(rate, (date, rate)) AS rate FROM usable GROUP BY ALL)
SELECT d.asset, d.quote, d.day, coalesce(e.rate, c.rate) AS rate, e.rate IS NOT NULL AS is_exact
FROM days d LEFT JOIN exact_q e ON e.asset = d.asset AND e.quote = d.quote AND e.qday = d.day
ASOF LEFT JOIN carry_q c ON c.asset = d.asset AND c.quote = d.quote AND c.qday <= d.day"""

RATE_GAPS = """
WITH d AS (SELECT DISTINCT asset, quote, CAST(date AS DATE) AS day FROM fx_quotes WHERE rate > 0),
g AS (SELECT *, lead(day) OVER (PARTITION BY asset, quote ORDER BY day) - day - 1 AS gap FROM d)
SELECT asset, quote, min(day) AS first_day, max(day) AS last_day, count(*) AS quoted_days,
       max(day) - min(day) + 1 - count(*) AS missing_days, coalesce(max(gap), 0) AS longest_gap
FROM g GROUP BY ALL"""

DECODED_RATE_FEED = """
WITH items AS (
  SELECT fetch_id, fetched_at, feed_date, unnest(CAST(json(payload) AS JSON[])) AS i FROM rate_feed),
rows AS (
  SELECT fetch_id, fetched_at, feed_date, i->>'cc' AS asset, 'UAH' AS quote, TRY_CAST(i->>'r030' AS INTEGER) AS code,
         i->>'txt' AS name, TRY_CAST(i->>'rate' AS DECIMAL(18,8)) AS rate,
         CAST(try_strptime(i->>'exchangedate', '%d.%m.%Y') AS DATE) AS exchange_day
  FROM items)
SELECT fetch_id, feed_date, asset, quote, code, name, rate, exchange_day,
       (fetched_at, fetch_id) = max((fetched_at, fetch_id)) OVER (PARTITION BY feed_date, asset) AS latest
FROM rows"""

RUNNING_BALANCE = PARSED_LINES_CTES + """
SELECT src_file, line_no, id, source, account, currency, date_time, amount,
       CAST(sum(amount) OVER (PARTITION BY source, account, currency ORDER BY date_time, id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS balance
FROM tx"""

UNTAGGED_OPERATIONS = PARSED_LINES_CTES + """
SELECT source, operation, count(*) AS tx_count, CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount,
       max(date_time) AS last_seen
FROM tagged0 WHERE len(tags) = 0 AND operation IS NOT NULL GROUP BY ALL"""

CROSS_FILE_COPIES = PARSED_LINES_CTES + """
, g AS (SELECT source, account, date_time, amount, currency, operation, src_file, count(*) AS n
        FROM tx WHERE source <> 'spreadsheets' GROUP BY ALL)
SELECT source, account, date_time, amount, currency, operation, list_sort(list(src_file)) AS files,
       sum(n) AS rows, max(n) AS max_per_file
FROM g GROUP BY ALL HAVING count(*) >= 2"""

LATE_ARRIVALS = PARSED_LINES_CTES + """
SELECT source, CAST(date_trunc('month', date_time) AS DATE) AS month, count(*) AS tx_count,
       max(CAST(loaded_at AS DATE) - CAST(date_time AS DATE)) AS max_lag_days,
       count(*) FILTER (WHERE CAST(loaded_at AS DATE) - CAST(date_time AS DATE) > 30) AS late_count
FROM tx WHERE source <> 'spreadsheets' GROUP BY ALL"""

BANK_VS_RULE_CATEGORY = PARSED_LINES_CTES + """
SELECT raw_category, category, count(*) AS tx_count FROM tagged WHERE source = 'pb' GROUP BY ALL"""

TOP_OPERATIONS_MONTHLY = PARSED_LINES_CTES + _converted_cte() + """
, k AS (
  SELECT CAST(date_trunc('month', c.day) AS DATE) AS month,
         regexp_replace(lower(regexp_replace(t.operation, '^[ \\x{00A0}]+|[ \\x{00A0}]+$', '', 'g')), ' +', ' ', 'g') AS op_key,
         -sum(c.eur_amount) AS spend, count(*) AS tx_count
  FROM converted c JOIN tx t USING (src_file, line_no) WHERE c.eur_amount < 0 GROUP BY ALL)
SELECT month, CAST(rank AS INTEGER) AS rank, op_key, spend, tx_count
FROM (SELECT *, row_number() OVER (PARTITION BY month ORDER BY spend DESC, op_key) AS rank FROM k) WHERE rank <= 10"""


TAGGED_CSV_ROWS = PARSED_LINES_CTES + f"""
, pb_tags AS (
  SELECT t.src_file, t.line_no, list_sort(list(DISTINCT r.tag)) AS tags
  FROM tx t JOIN rules r ON r.provider = 'pb'
   AND ((r.func = 'EQ' AND t.operation = r.pattern)
     OR (r.func = 'CONTAINS' AND contains(t.operation, r.pattern))
     OR (r.func = 'REGEX' AND regexp_matches(t.operation, r.pattern)))
  GROUP BY ALL)
SELECT {_CANONICAL}, coalesce(array_to_string(p.tags, ','), '') AS tags
FROM tx LEFT JOIN pb_tags p USING (src_file, line_no)"""
SERVING_FLAT_ROWS = PARSED_LINES_CTES + """
SELECT id, date_time AS transaction_date, amount, currency, operation AS description, category FROM tagged"""
SERVING_ARRAY_ROWS = PARSED_LINES_CTES + """
SELECT id, date_time AS transaction_date, amount, currency, operation AS description, list_sort(list_distinct(tags)) AS tags,
       category FROM tagged"""
MULTICURRENCY_ROWS = PARSED_LINES_CTES + _converted_cte() + """
SELECT g.id, c.day AS transaction_date, g.amount, g.operation AS description, g.tags, g.category, g.currency,
       c.eur_amount, c.usd_amount, c.czk_amount, c.uah_amount, c.btc_amount
FROM tagged g JOIN converted c USING (src_file, line_no)"""
SHEET_ARCHIVE_ROWS = PARSED_LINES_CTES + """
SELECT amount, category, date, 'spreadsheets-' || CAST(n AS VARCHAR) AS id, reportDate, source, tags, operation FROM sheet_n"""
PB_ROWS_AFTER_MONTH_LOAD = NORMALIZED_PB
TAGS_TEXT_ROUND_TRIP = PARSED_LINES_CTES + """
SELECT src_file, line_no, array_to_string(tags, ',') AS tags_text,
       CASE WHEN len(tags) = 0 THEN CAST([] AS VARCHAR[]) ELSE string_split(array_to_string(tags, ','), ',') END AS tags_back
FROM tagged0"""
FILTERED_BY_FOOD_PROMO = PARSED_LINES_CTES + f"""
SELECT {_CANONICAL}, tags, category, 'any' AS mode FROM tagged WHERE list_has_any(tags, ['FOOD', 'promo'])
UNION ALL
SELECT {_CANONICAL}, tags, category, 'all' AS mode FROM tagged WHERE list_has_all(tags, ['FOOD', 'promo'])"""
RAW_PB_TAGGED = PARSED_LINES_CTES + """
, raw AS (
  SELECT src_file, line_no, description AS operation, regexp_replace(category_text, '^ +| +$', '', 'g') AS raw_category,
         op_date AS date, op_time AS time,
         regexp_replace(regexp_replace(amount_text, '^ +| +$', '', 'g'), '[^\\x00-\\x7F]', '', 'g') AS amount_orig
  FROM pb_d),
raw_tags AS (
  SELECT t.src_file, t.line_no, list_sort(list(DISTINCT r.tag)) AS tags
  FROM raw t JOIN rules r ON r.provider = 'pb'
   AND ((r.func = 'EQ' AND t.operation = r.pattern)
     OR (r.func = 'CONTAINS' AND contains(t.operation, r.pattern))
     OR (r.func = 'REGEX' AND regexp_matches(t.operation, r.pattern)))
  GROUP BY ALL)
SELECT src_file, line_no, 'UNKNOWN' AS category, coalesce(array_to_string(rt.tags, ','), '') AS tags, raw_category,
       operation, date, time, amount_orig, replace(amount_orig, ',', '.') AS amount_clean,
       TRY_CAST(replace(amount_orig, ',', '.') AS DECIMAL(18,2)) AS amount
FROM raw LEFT JOIN raw_tags rt USING (src_file, line_no)"""
SERVING_CONSTRAINT_VIOLATIONS = PARSED_LINES_CTES + """
, v AS (
  SELECT coalesce(id, '') AS id, 'null_id' AS violation FROM tagged WHERE id IS NULL
  UNION ALL SELECT coalesce(id, ''), 'null_date' FROM tagged WHERE date_time IS NULL
  UNION ALL SELECT coalesce(id, ''), 'amount_range' FROM tagged WHERE abs(amount) >= 100000000
  UNION ALL SELECT coalesce(id, ''), 'id_too_long' FROM tagged WHERE length(id) > 256
  UNION ALL SELECT coalesce(id, ''), 'tag_too_long' FROM tagged WHERE len(list_filter(tags, lambda x: length(x) > 48)) > 0
  UNION ALL SELECT id, 'duplicate_id' FROM tagged WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT coalesce(id, ''), 'unknown_tag' FROM (SELECT id, unnest(tags) AS tag FROM tagged)
            WHERE tag <> 'OTHER' AND tag NOT IN (SELECT value FROM tag_values))
SELECT DISTINCT id, violation FROM v"""
FILE_LOAD_SUMMARY = PARSED_LINES_CTES + """
, raw AS (
  SELECT 'pb' AS source, src_file, line_no, loaded_at FROM pb_lines
  UNION ALL SELECT 'alfa', src_file, line_no, loaded_at FROM alfa_lines
  UNION ALL SELECT 'cs', src_file, line_no, loaded_at FROM cs_lines),
files AS (
  SELECT src_file, source, min(loaded_at) AS loaded_at, count(DISTINCT line_no) AS lines,
         count(*) - count(DISTINCT line_no) AS repeated
  FROM raw GROUP BY ALL),
outcome AS (
  SELECT src_file, count(*) FILTER (WHERE reason IS NULL) AS accepted, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
         min(date) FILTER (WHERE reason IS NULL) AS first_day, max(date) FILTER (WHERE reason IS NULL) AS last_day
  FROM parsed WHERE source <> 'spreadsheets' GROUP BY ALL)
SELECT f.src_file, f.source, f.loaded_at, f.lines, f.repeated, coalesce(o.accepted, 0) AS accepted,
       coalesce(o.rejected, 0) AS rejected, o.first_day, o.last_day
FROM files f LEFT JOIN outcome o USING (src_file)"""
RECURRING_PAYMENTS = PARSED_LINES_CTES + """
, m AS (SELECT DISTINCT source, account, operation, amount, CAST(date_trunc('month', date_time) AS DATE) AS month
        FROM tx WHERE amount < 0),
i AS (SELECT *, year(month) * 12 + month(month) - row_number() OVER (PARTITION BY source, account, operation, amount
                                                                      ORDER BY month) AS island FROM m),
runs AS (SELECT source, account, operation, amount, island, count(*) AS len, min(month) AS f, max(month) AS l
         FROM i GROUP BY ALL)
SELECT source, account, operation, amount, min(f) AS first_month, max(l) AS last_month, sum(len) AS months,
       max(len) AS longest_run
FROM runs GROUP BY ALL HAVING max(len) >= 3"""
UNUSUAL_AMOUNTS = PARSED_LINES_CTES + """
, e AS (SELECT id, source, account, operation, amount, -CAST(amount AS DOUBLE) AS x FROM tx WHERE amount < 0),
g AS (SELECT source, account, operation, median(x) AS med FROM e GROUP BY ALL HAVING count(*) >= 5),
d AS (SELECT e.*, g.med, abs(e.x - g.med) AS dev FROM e JOIN g
        ON e.source IS NOT DISTINCT FROM g.source AND e.account IS NOT DISTINCT FROM g.account
       AND e.operation IS NOT DISTINCT FROM g.operation),
m AS (SELECT source, account, operation, median(dev) AS mad FROM d GROUP BY ALL)
SELECT d.id, d.source, d.account, d.operation, d.amount, d.med, m.mad
FROM d JOIN m ON d.source IS NOT DISTINCT FROM m.source AND d.account IS NOT DISTINCT FROM m.account
             AND d.operation IS NOT DISTINCT FROM m.operation
WHERE m.mad > 0 AND d.x > d.med + 10 * m.mad"""
SUGGESTED_CONTAINS_RULES = PARSED_LINES_CTES + """
, w AS (SELECT DISTINCT src_file, line_no, raw_category, unnest(regexp_split_to_array(lower(operation), '[^\\p{L}\\p{N}]+')) AS word
        FROM tx WHERE source = 'pb' AND raw_category IS NOT NULL AND raw_category <> ''),
w3 AS (SELECT * FROM w WHERE length(word) >= 3),
s AS (SELECT word, count(*) AS support FROM w3 GROUP BY ALL HAVING count(*) >= 50),
p AS (SELECT word, raw_category, count(*) AS hits FROM w3 GROUP BY ALL)
SELECT p.word, p.raw_category, s.support, p.hits / s.support AS precision
FROM p JOIN s USING (word) WHERE p.hits / s.support >= 0.9"""


OVERLAP_DEDUPED = PARSED_LINES_CTES + f"""
, g AS (SELECT t.*, count(*) OVER (PARTITION BY source, account, date_time, amount, currency, operation, src_file)
               AS per_file FROM tx t WHERE source <> 'spreadsheets'),
r AS (SELECT *, row_number() OVER (PARTITION BY source, account, date_time, amount, currency, operation
                                   ORDER BY loaded_at, src_file, line_no) AS rk,
             max(per_file) OVER (PARTITION BY source, account, date_time, amount, currency, operation) AS keep
      FROM g)
SELECT {_CANONICAL} FROM r WHERE rk <= keep"""

_FEED_CTE = """
, feed_items AS (SELECT fetch_id, fetched_at, feed_date, unnest(CAST(json(payload) AS JSON[])) AS i FROM rate_feed),
feed_rows AS (
  SELECT fetch_id, fetched_at, feed_date, i->>'cc' AS asset, TRY_CAST(i->>'rate' AS DECIMAL(18,8)) AS rate FROM feed_items),
feed_latest AS (
  SELECT feed_date, asset, max(rate) AS rate FROM (
    SELECT *, (fetched_at, fetch_id) = max((fetched_at, fetch_id)) OVER (PARTITION BY feed_date, asset) AS latest
    FROM feed_rows) WHERE latest GROUP BY ALL)
"""
FEED_FILLED_RATES = PARSED_LINES_CTES + _FEED_CTE + """
SELECT t.src_file, t.line_no, t.id, t.day, t.currency, t.amount, f.rate
FROM tx_day t LEFT JOIN feed_latest f ON f.asset = t.currency AND f.feed_date = strftime(t.day, '%Y%m%d')"""
FEED_VS_QUOTES = PARSED_LINES_CTES + _FEED_CTE + """
SELECT f.asset, CAST(strptime(f.feed_date, '%Y%m%d') AS DATE) AS day, f.rate AS feed_rate, e.rate AS table_rate,
       (CAST(e.rate AS DOUBLE) - CAST(f.rate AS DOUBLE)) / CAST(f.rate AS DOUBLE) AS rel_diff
FROM feed_latest f JOIN exact_q e ON e.asset = f.asset AND e.quote = 'UAH'
 AND e.qday = CAST(strptime(f.feed_date, '%Y%m%d') AS DATE)"""
FREQUENT_OPERATIONS = PARSED_LINES_CTES + """
, k AS (SELECT regexp_replace(lower(regexp_replace(operation, '^[ \\x{00A0}]+|[ \\x{00A0}]+$', '', 'g')), ' +', ' ', 'g')
               AS op_key FROM tx)
SELECT op_key, count(*) AS est_count FROM k WHERE op_key IS NOT NULL GROUP BY op_key
HAVING count(*) >= 0.001 * (SELECT count(*) FROM tx)"""
ACCOUNT_GROUPS = PARSED_LINES_CTES + """
, cs_rows AS (SELECT t.account, d.partner_account FROM tx t JOIN cs_d d USING (src_file, line_no) WHERE t.source = 'cs'),
own AS (SELECT DISTINCT account FROM cs_rows WHERE account IS NOT NULL),
edges AS (SELECT DISTINCT account AS a, partner_account AS b FROM cs_rows
          WHERE partner_account IN (SELECT account FROM own) AND partner_account <> account),
und AS (SELECT a, b FROM edges UNION SELECT b, a FROM edges),
reach(node, other) AS (
  SELECT account, account FROM own
  UNION SELECT r.node, u.b FROM reach r JOIN und u ON u.a = r.other)
SELECT node AS account, min(other) AS group_id, count(DISTINCT other) AS group_size FROM reach GROUP BY node"""


REJECTED_QUOTES = """
SELECT date, asset, quote, rate, CASE WHEN rate IS NULL THEN 'null_rate' ELSE 'non_positive_rate' END AS reason
FROM fx_quotes WHERE rate IS NULL OR rate <= 0"""
UNPARSEABLE_FETCHES = """
SELECT fetch_id, fetched_at, sheet_name, 'unparseable_payload' AS reason
FROM sheet_feed WHERE NOT json_valid(payload) OR json_type(payload) <> 'ARRAY'"""


# Job name -> reference SQL, for the jobs whose result the SQL states exactly.
BY_JOB = {
    "normalize_pb": NORMALIZED_PB,
    "normalize_alfa": NORMALIZED_ALFA,
    "normalize_cs": NORMALIZED_CS,
    "normalize_sheet": NORMALIZED_SHEET,
    "union_sources": UNION_OF_SOURCES,
    "dedup_by_id": DEDUP_BY_ID,
    "reject_report": REJECTED_LINES,
    "assign_transaction_ids": TRANSACTION_IDS,
    "decode_and_prepare_sheet_records": PREPARED_SHEET_RECORDS,
    "tag_by_source": TAGS_BY_SOURCE,
    "tag_by_pb_rules": TAGS_BY_PB_RULES,
    "pick_main_category": MAIN_CATEGORY,
    "explode_tags": TAG_BRIDGE,
    "category_conflicts": CATEGORY_CONFLICTS,
    "load_rules": LOADED_RULES,
    "load_categories": ORDERED_CATEGORIES,
    "rule_hit_counts": RULE_HITS,
    "clean_rate_quotes": CLEAN_QUOTES,
    "daily_rate_calendar": RATE_CALENDAR,
    "rate_gap_report": RATE_GAPS,
    "latest_rate_per_pair": LATEST_RATE_2023_06_30,
    "decode_rate_feed": DECODED_RATE_FEED,
    "rate_exact_lookup": EXACT_RATE_EUR,
    "rate_asof_lookup": ASOF_RATE_EUR,
    "convert_to_five_currencies": FIVE_CURRENCY_AMOUNTS,
    "monthly_spend_report": MONTHLY_SPEND_EUR,
    "monthly_category_spend": MONTHLY_SPEND_USD,
    "account_running_balance": RUNNING_BALANCE,
    "untagged_operations": UNTAGGED_OPERATIONS,
    "cross_source_duplicates": CROSS_FILE_COPIES,
    "late_arrival_report": LATE_ARRIVALS,
    "bank_vs_rule_category": BANK_VS_RULE_CATEGORY,
    "top_operations_monthly": TOP_OPERATIONS_MONTHLY,
    "full_statement_refresh": MAIN_CATEGORY,
    "read_normalized_table": UNION_OF_SOURCES,
    "read_tagged_table": MAIN_CATEGORY,
    "plain_csv_export": UNION_OF_SOURCES,
    "tagged_csv_export": TAGGED_CSV_ROWS,
    "serving_flat_publish": SERVING_FLAT_ROWS,
    "tag_bridge_publish": TAG_BRIDGE,
    "serving_array_publish": SERVING_ARRAY_ROWS,
    "multicurrency_refresh": MULTICURRENCY_ROWS,
    "sheet_archive_dump": SHEET_ARCHIVE_ROWS,
    "read_sheet_archive": NORMALIZED_SHEET,
    "load_monthly_statement_files": PB_ROWS_AFTER_MONTH_LOAD,
    "upsert_tagged_by_id": MAIN_CATEGORY,
    "tags_text_round_trip": TAGS_TEXT_ROUND_TRIP,
    "filter_by_tags": FILTERED_BY_FOOD_PROMO,
    "tag_raw_pb_rows": RAW_PB_TAGGED,
    "check_serving_constraints": SERVING_CONSTRAINT_VIOLATIONS,
    "file_load_summary": FILE_LOAD_SUMMARY,
    "recurring_payments": RECURRING_PAYMENTS,
    "unusual_amounts": UNUSUAL_AMOUNTS,
    "suggest_contains_rules": SUGGESTED_CONTAINS_RULES,
    "dedup_overlapping_exports": OVERLAP_DEDUPED,
    "fill_missing_uah_rate": FEED_FILLED_RATES,
    "rate_feed_vs_quotes": FEED_VS_QUOTES,
    "frequent_operations": FREQUENT_OPERATIONS,
    "account_transfer_groups": ACCOUNT_GROUPS,
    "rejected_rate_quotes": REJECTED_QUOTES,
    "unparseable_sheet_fetches": UNPARSEABLE_FETCHES,
}
