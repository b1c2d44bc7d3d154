"""The jobs' results restated as plain SQL, for cross-checking in another engine.

Each constant is one self-contained statement over the raw tables
``asm_territory``, ``pg_orders`` and ``pg_payments`` (as registered views) in the
DuckDB dialect.  They share the same building blocks as the DataFrame plans
(lenient amounts and dates, channel selection, null-safe attribution, per-ASM
totals) written the naive way, with ``count(DISTINCT)`` and a union of report
levels, so a disagreement points at a rule rather than at an optimisation.
File order is the scan order of each table (one file per table).
"""

from __future__ import annotations

AMOUNT_SHAPE_SQL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"


def _amount(col: str) -> str:
    text = f"trim(CAST({col} AS VARCHAR), ' ')"
    return f"(CASE WHEN regexp_full_match({text}, '{AMOUNT_SHAPE_SQL}') THEN try_cast({text} AS DECIMAL(18,2)) END)"


def _date(col: str) -> str:
    t = f"CAST({col} AS VARCHAR)"
    year_ok = f"substr({t}, 1, 4) <> '0000'"
    return f"""(CASE
      WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') AND {year_ok}
        THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') AND {year_ok}
        THEN try_strptime({t}, '%Y-%m-%dT%H:%M:%S')
      WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {year_ok}
        THEN try_strptime({t}, '%Y-%m-%d')
      WHEN regexp_full_match({t}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}') AND substr({t}, 7, 4) <> '0000'
        THEN try_strptime({t}, '%d/%m/%Y %H:%M')
    END)"""


def _base(null_keys_match: bool = True) -> str:
    eq = "IS NOT DISTINCT FROM" if null_keys_match else "="
    return f"""
WITH
terr AS (SELECT CAST(code AS VARCHAR) AS code, CAST(head AS VARCHAR) AS head,
                CAST(asmname AS VARCHAR) AS asmname, CAST(parentcode AS VARCHAR) AS parentcode FROM asm_territory),
tl AS (SELECT code AS t_code, head, asmname, true AS t_hit FROM terr),
o_raw AS (SELECT row_number() OVER () - 1 AS row_order, * FROM pg_orders),
o AS (
  SELECT CAST(row_order AS BIGINT) AS row_order, CAST(RequestNo AS VARCHAR) AS request_no, code, Retailer AS retailer,
         Status AS status, PGType AS pg_type, coalesce({_amount('Amount')}, 0.00::DECIMAL(18,2)) AS amount,
         CAST({_date('AddedDate')} AS TIMESTAMP) AS added_date, Amount AS amount_raw, AddedDate AS added_date_raw
  FROM o_raw),
p_raw AS (SELECT row_number() OVER () - 1 AS row_order, * FROM pg_payments),
p AS (
  SELECT CAST(row_order AS BIGINT) AS row_order, PaymentId AS payment_id, OrderId AS order_id, Status AS status,
         PGType AS pg_type, coalesce({_amount('TotalAmount')}, 0.00::DECIMAL(18,2)) AS total_amount,
         CAST(CreatedAt AS TIMESTAMP) AS created_at, TotalAmount AS total_amount_raw
  FROM p_raw),
co AS (SELECT * FROM o WHERE pg_type = 'PG-2' AND lower(status) = 'captured'),
ap AS (SELECT * FROM p WHERE pg_type = 'PG-5' AND lower(status) = 'accepted'),
ao AS (SELECT co.*, tl.head, tl.asmname, coalesce(tl.t_hit, false) AS mapped
       FROM co LEFT JOIN tl ON co.code {eq} tl.t_code),
mp AS (SELECT ap.row_order, ap.payment_id, ap.order_id, ap.total_amount, ap.created_at,
              ol.o_request_no AS request_no, ol.code, ol.retailer, coalesce(ol.o_hit, false) AS order_found
       FROM ap LEFT JOIN (SELECT request_no AS o_request_no, code, retailer, true AS o_hit FROM o) ol
         ON ap.order_id = ol.o_request_no),
apt AS (SELECT mp.*, tl.head, tl.asmname, coalesce(tl.t_hit, false) AS mapped
        FROM mp LEFT JOIN tl ON mp.code {eq} tl.t_code),
act AS (
  SELECT 'PG-2' AS channel, head, asmname AS asm, retailer, amount FROM ao WHERE head IS NOT NULL AND asmname IS NOT NULL
  UNION ALL
  SELECT 'PG-5', head, asmname, retailer, total_amount FROM apt WHERE head IS NOT NULL AND asmname IS NOT NULL),
c2 AS (SELECT head, asm, sum(amount) AS ftd_pg2, count(DISTINCT retailer) AS outlets_pg2
       FROM act WHERE channel = 'PG-2' GROUP BY head, asm),
c5 AS (SELECT head, asm, sum(amount) AS ftd_pg5, count(DISTINCT retailer) AS outlets_pg5
       FROM act WHERE channel = 'PG-5' GROUP BY head, asm),
comb AS (SELECT head, asm, count(DISTINCT retailer) AS total_outlets FROM act WHERE retailer IS NOT NULL GROUP BY head, asm),
cmp AS (
  SELECT k.head, k.asm,
         CAST(coalesce(c2.ftd_pg2, 0) AS DECIMAL(28,2)) AS ftd_pg2, CAST(coalesce(c2.outlets_pg2, 0) AS BIGINT) AS outlets_pg2,
         CAST(coalesce(c5.ftd_pg5, 0) AS DECIMAL(28,2)) AS ftd_pg5, CAST(coalesce(c5.outlets_pg5, 0) AS BIGINT) AS outlets_pg5,
         CAST(coalesce(c2.ftd_pg2, 0) + coalesce(c5.ftd_pg5, 0) AS DECIMAL(28,2)) AS total_pg,
         CAST(coalesce(comb.total_outlets, 0) AS BIGINT) AS total_outlets
  FROM (SELECT DISTINCT head, asm FROM act) k
  LEFT JOIN c2 ON k.head = c2.head AND k.asm = c2.asm
  LEFT JOIN c5 ON k.head = c5.head AND k.asm = c5.asm
  LEFT JOIN comb ON k.head = comb.head AND k.asm = comb.asm),
summ AS (SELECT * FROM cmp WHERE ftd_pg2 > 0 OR ftd_pg5 > 0),
um AS (SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28,2)) AS amount, count(*) AS n FROM apt WHERE head IS NULL),
lvl AS (
  SELECT 0 AS lvl, head, asm, ftd_pg2, outlets_pg2, ftd_pg5, outlets_pg5, total_pg, total_outlets FROM summ
  UNION ALL
  SELECT 1, head, NULL, sum(ftd_pg2), sum(outlets_pg2), sum(ftd_pg5), sum(outlets_pg5), sum(total_pg), sum(total_outlets)
  FROM summ GROUP BY head
  UNION ALL
  SELECT 3, NULL, NULL, sum(ftd_pg2), sum(outlets_pg2), sum(ftd_pg5) + (SELECT amount FROM um), sum(outlets_pg5),
         sum(total_pg) + (SELECT amount FROM um), sum(total_outlets)
  FROM summ HAVING count(*) > 0),
rpt AS (
  SELECT CAST(row_number() OVER (ORDER BY lvl = 3, head, lvl, asm) AS INTEGER) AS line_no,
         CASE lvl WHEN 0 THEN 'detail' WHEN 1 THEN 'subtotal' ELSE 'grand_total' END AS row_kind,
         CASE lvl WHEN 0 THEN head WHEN 1 THEN head || ' Total' ELSE 'Grand Total' END AS head,
         CASE lvl WHEN 0 THEN asm ELSE '' END AS asm,
         CAST(ftd_pg2 AS DECIMAL(28,2)) AS ftd_pg2, CAST(outlets_pg2 AS BIGINT) AS outlets_pg2,
         CAST(ftd_pg5 AS DECIMAL(28,2)) AS ftd_pg5, CAST(outlets_pg5 AS BIGINT) AS outlets_pg5,
         CAST(total_pg AS DECIMAL(28,2)) AS total_pg, CAST(total_outlets AS BIGINT) AS total_outlets,
         lvl AS level, head AS raw_head
  FROM lvl)
"""


BASE_SQL = _base()
BASE_SQL_NULL_KEYS_UNEQUAL = _base(null_keys_match=False)

REPORT_SELECT = """SELECT line_no, row_kind, head, asm, ftd_pg2, outlets_pg2, ftd_pg5, outlets_pg5, total_pg, total_outlets
FROM rpt"""

# The whole report, as the batch job and the streaming report publish it.
ASM_PG_BUSINESS_REPORT_SQL = BASE_SQL + REPORT_SELECT
# The report with SQL join semantics: null codes equal nothing.
REPORT_SQL_NULL_KEYS_SQL = BASE_SQL_NULL_KEYS_UNEQUAL + REPORT_SELECT

CONFORM_TERRITORY_SQL = BASE_SQL + "SELECT code, head, asmname, parentcode FROM terr"
CONFORM_ORDERS_SQL = BASE_SQL + (
    "SELECT row_order, request_no, code, retailer, status, pg_type, amount, added_date FROM o"
)
CONFORM_PAYMENTS_SQL = BASE_SQL + (
    "SELECT row_order, payment_id, order_id, status, pg_type, total_amount, created_at FROM p"
)
CAPTURED_ORDERS_SQL = BASE_SQL + "SELECT row_order, request_no, code, retailer, amount FROM co"
ACCEPTED_PAYMENTS_SQL = BASE_SQL + "SELECT row_order, payment_id, order_id, total_amount FROM ap"
ATTRIBUTE_ORDERS_SQL = BASE_SQL + (
    "SELECT row_order, request_no, code, retailer, amount, head, asmname, mapped FROM ao"
)
MATCH_PAYMENTS_SQL = BASE_SQL + (
    "SELECT row_order, payment_id, order_id, total_amount, request_no, code, retailer, order_found FROM mp"
)
ATTRIBUTE_PAYMENTS_SQL = BASE_SQL + (
    "SELECT row_order, payment_id, order_id, total_amount, request_no, code, retailer, order_found, head, asmname, mapped"
    " FROM apt"
)
CHANNEL_PG2_SQL = BASE_SQL + (
    "SELECT head, asm, CAST(ftd_pg2 AS DECIMAL(28,2)) AS ftd_pg2, CAST(outlets_pg2 AS BIGINT) AS outlets_pg2 FROM c2"
)
CHANNEL_PG5_SQL = BASE_SQL + (
    "SELECT head, asm, CAST(ftd_pg5 AS DECIMAL(28,2)) AS ftd_pg5, CAST(outlets_pg5 AS BIGINT) AS outlets_pg5 FROM c5"
)
COMBINED_OUTLETS_SQL = BASE_SQL + "SELECT head, asm, CAST(total_outlets AS BIGINT) AS total_outlets FROM comb"
CHANNEL_COMPARISON_SQL = BASE_SQL + "SELECT * FROM cmp"
ASM_SUMMARY_SQL = BASE_SQL + "SELECT * FROM summ"
UNMATCHED_AMOUNT_SQL = BASE_SQL + "SELECT amount, CAST(n AS BIGINT) AS rows FROM um"
HEAD_SUBTOTALS_SQL = BASE_SQL + (
    "SELECT raw_head AS head, head AS label, ftd_pg2, outlets_pg2, ftd_pg5, outlets_pg5, total_pg, total_outlets"
    " FROM rpt WHERE level = 1"
)
GRAND_TOTAL_SQL = BASE_SQL + (
    "SELECT ftd_pg2, outlets_pg2, ftd_pg5, outlets_pg5, total_pg, total_outlets FROM rpt WHERE level = 3"
)
ASM_ROSTER_SQL = BASE_SQL + (
    "SELECT DISTINCT head, asmname AS asm FROM terr WHERE head IS NOT NULL AND asmname IS NOT NULL"
)
ROSTER_SUMMARY_SQL = BASE_SQL + """
SELECT r.head, r.asm,
       CAST(coalesce(cmp.ftd_pg2, 0) AS DECIMAL(28,2)) AS ftd_pg2, CAST(coalesce(cmp.outlets_pg2, 0) AS BIGINT) AS outlets_pg2,
       CAST(coalesce(cmp.ftd_pg5, 0) AS DECIMAL(28,2)) AS ftd_pg5, CAST(coalesce(cmp.outlets_pg5, 0) AS BIGINT) AS outlets_pg5,
       CAST(coalesce(cmp.total_pg, 0) AS DECIMAL(28,2)) AS total_pg, CAST(coalesce(cmp.total_outlets, 0) AS BIGINT) AS total_outlets
FROM (SELECT DISTINCT head, asmname AS asm FROM terr WHERE head IS NOT NULL AND asmname IS NOT NULL) r
LEFT JOIN cmp ON r.head = cmp.head AND r.asm = cmp.asm"""
IDLE_ASMS_SQL = BASE_SQL + """
SELECT DISTINCT head, asmname AS asm FROM terr
WHERE head IS NOT NULL AND asmname IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cmp WHERE cmp.head = terr.head AND cmp.asm = terr.asmname)"""
SUPPRESSED_ASMS_SQL = BASE_SQL + (
    "SELECT head, asm, ftd_pg2, ftd_pg5, total_outlets FROM cmp WHERE ftd_pg2 <= 0 AND ftd_pg5 <= 0"
)
UNMATCHED_PAYMENT_ANOMALIES_SQL = BASE_SQL + """
SELECT payment_id, order_id, total_amount AS amount, request_no, code,
       CASE WHEN NOT order_found THEN 'no_order' WHEN NOT mapped THEN 'code_not_mapped' ELSE 'no_head' END AS reason
FROM apt WHERE head IS NULL"""
STREAMING_UNMATCHED_PAYMENTS_SQL = BASE_SQL + """
SELECT row_order, payment_id, order_id, total_amount AS amount, request_no, code,
       CASE WHEN NOT order_found THEN 'no_order' WHEN NOT mapped THEN 'code_not_mapped' ELSE 'no_head' END AS reason
FROM apt WHERE head IS NULL"""
UNMAPPED_PG2_ORDERS_SQL = BASE_SQL + """
SELECT row_order, request_no, code, retailer, amount,
       CASE WHEN NOT mapped THEN 'code_not_mapped' WHEN head IS NULL THEN 'no_head' ELSE 'no_asm' END AS reason
FROM ao WHERE head IS NULL OR asmname IS NULL"""
VANISHED_ROWS_SQL = BASE_SQL + """
SELECT 'PG-2' AS channel, row_order, head, retailer, amount FROM ao WHERE head IS NOT NULL AND asmname IS NULL
UNION ALL
SELECT 'PG-5', row_order, head, retailer, total_amount FROM apt WHERE head IS NOT NULL AND asmname IS NULL"""
DOUBLE_CHANNEL_ORDERS_SQL = BASE_SQL + """
SELECT co.row_order, co.request_no, co.retailer, co.amount, CAST(count(*) AS BIGINT) AS payments,
       CAST(sum(ap.total_amount) AS DECIMAL(28,2)) AS payment_amount
FROM co JOIN ap ON ap.order_id = co.request_no
GROUP BY co.row_order, co.request_no, co.retailer, co.amount"""
OUTLET_ACTIVITY_SQL = BASE_SQL + """
SELECT head, asm, retailer,
       CAST(count(*) FILTER (WHERE channel = 'PG-2') AS BIGINT) AS pg2_rows,
       CAST(coalesce(sum(amount) FILTER (WHERE channel = 'PG-2'), 0) AS DECIMAL(28,2)) AS pg2_amount,
       CAST(count(*) FILTER (WHERE channel = 'PG-5') AS BIGINT) AS pg5_rows,
       CAST(coalesce(sum(amount) FILTER (WHERE channel = 'PG-5'), 0) AS DECIMAL(28,2)) AS pg5_amount
FROM act WHERE retailer IS NOT NULL GROUP BY head, asm, retailer"""
MULTI_ASM_RETAILERS_SQL = BASE_SQL + """
SELECT retailer, CAST(count(DISTINCT (head, asm)) AS BIGINT) AS asms, CAST(count(DISTINCT head) AS BIGINT) AS heads
FROM act a WHERE retailer IS NOT NULL
  AND EXISTS (SELECT 1 FROM summ s WHERE s.head = a.head AND s.asm = a.asm)
GROUP BY retailer HAVING count(DISTINCT (head, asm)) >= 2"""
RETAILER_CHANNEL_OVERLAP_SQL = BASE_SQL + """,
per AS (SELECT head, asm, retailer, bool_or(channel = 'PG-2') AS in2, bool_or(channel = 'PG-5') AS in5
        FROM act WHERE retailer IS NOT NULL GROUP BY head, asm, retailer)
SELECT s.head, s.asm,
       CAST(count(per.retailer) FILTER (WHERE in2 AND in5) AS BIGINT) AS both,
       CAST(count(per.retailer) FILTER (WHERE in2 AND NOT in5) AS BIGINT) AS pg2_only,
       CAST(count(per.retailer) FILTER (WHERE in5 AND NOT in2) AS BIGINT) AS pg5_only
FROM summ s LEFT JOIN per ON s.head = per.head AND s.asm = per.asm
GROUP BY s.head, s.asm"""
HEAD_DISTINCT_OUTLETS_SQL = BASE_SQL + """
SELECT s.head, CAST(s.summed AS BIGINT) AS summed_outlets, CAST(coalesce(d.n, 0) AS BIGINT) AS distinct_outlets
FROM (SELECT head, sum(total_outlets) AS summed FROM summ GROUP BY head) s
LEFT JOIN (SELECT a.head, count(DISTINCT a.retailer) AS n FROM act a
           WHERE a.retailer IS NOT NULL AND EXISTS (SELECT 1 FROM summ x WHERE x.head = a.head AND x.asm = a.asm)
           GROUP BY a.head) d ON s.head = d.head"""
MONEY_LEAKAGE_SUMMARY_SQL = BASE_SQL + """,
supp AS (SELECT head, asm FROM cmp WHERE ftd_pg2 <= 0 AND ftd_pg5 <= 0),
rows_all AS (
  SELECT 'pg2_' || CASE
      WHEN ao.head IS NOT NULL AND ao.asmname IS NOT NULL THEN
        CASE WHEN EXISTS (SELECT 1 FROM supp WHERE supp.head = ao.head AND supp.asm = ao.asmname) THEN 'suppressed' ELSE 'credited' END
      WHEN ao.head IS NOT NULL THEN 'no_asm'
      WHEN NOT ao.mapped THEN 'code_not_mapped' ELSE 'no_head' END AS category, amount
  FROM ao
  UNION ALL
  SELECT 'pg5_' || CASE
      WHEN apt.head IS NOT NULL AND apt.asmname IS NOT NULL THEN
        CASE WHEN EXISTS (SELECT 1 FROM supp WHERE supp.head = apt.head AND supp.asm = apt.asmname) THEN 'suppressed' ELSE 'credited' END
      WHEN apt.head IS NOT NULL THEN 'no_asm'
      WHEN NOT apt.order_found THEN 'no_order'
      WHEN NOT apt.mapped THEN 'code_not_mapped' ELSE 'no_head' END, total_amount
  FROM apt),
cats AS (SELECT unnest(['pg2_credited', 'pg2_suppressed', 'pg2_code_not_mapped', 'pg2_no_head', 'pg2_no_asm',
                        'pg5_credited', 'pg5_suppressed', 'pg5_no_order', 'pg5_code_not_mapped', 'pg5_no_head',
                        'pg5_no_asm']) AS category)
SELECT cats.category, CAST(count(rows_all.category) AS BIGINT) AS rows,
       CAST(coalesce(sum(rows_all.amount), 0) AS DECIMAL(28,2)) AS amount
FROM cats LEFT JOIN rows_all ON cats.category = rows_all.category GROUP BY cats.category"""
PAYMENT_ORDER_FANOUT_SQL = BASE_SQL + """,
per_pay AS (SELECT row_order, payment_id, any_value(total_amount) AS total_amount,
                   count(*) AS attributed_rows FROM apt GROUP BY row_order, payment_id),
per_match AS (SELECT row_order, count(*) AS order_rows FROM mp GROUP BY row_order)
SELECT per_pay.row_order, per_pay.payment_id, CAST(per_match.order_rows AS BIGINT) AS order_rows,
       CAST(per_pay.attributed_rows AS BIGINT) AS attributed_rows,
       CAST(per_pay.total_amount * (per_pay.attributed_rows - 1) AS DECIMAL(28,2)) AS extra_amount
FROM per_pay JOIN per_match ON per_pay.row_order = per_match.row_order
WHERE per_pay.attributed_rows > 1"""
REPORT_BALANCE_CHECK_SQL = BASE_SQL + """,
sub AS (SELECT sum(ftd_pg5) AS s5, sum(total_pg) AS st FROM rpt WHERE level = 1),
g AS (SELECT ftd_pg5 AS g5, total_pg AS gt FROM rpt WHERE level = 3)
SELECT CAST(sub.s5 AS DECIMAL(28,2)) AS subtotal_pg5, CAST(sub.st AS DECIMAL(28,2)) AS subtotal_total,
       um.amount AS unmatched, g.g5 AS grand_pg5, g.gt AS grand_total,
       (g.g5 = sub.s5 + um.amount AND g.gt = sub.st + um.amount) AS balanced
FROM g, sub, um"""
REPORT_DATE_SQL = BASE_SQL + """
SELECT CAST(arg_min(added_date, row_order) AS TIMESTAMP) AS report_date,
       upper(strftime(arg_min(added_date, row_order), '%d %b %Y')) AS date_label
FROM o WHERE added_date IS NOT NULL"""
REPORT_TITLE_SQL = BASE_SQL + """,
d AS (SELECT CAST(arg_min(added_date, row_order) AS DATE) AS report_date FROM o WHERE added_date IS NOT NULL)
SELECT report_date, upper(strftime(report_date, '%d %b %Y')) AS date_label,
       'ASM WISE PG BUSINESS WITH MERCHANT COUNT ' || upper(strftime(report_date, '%d %b %Y')) AS title
FROM d"""
COERCE_AMOUNTS_SQL = BASE_SQL + f"""
SELECT raw, coalesce({_amount('raw')}, 0.00::DECIMAL(18,2)) AS amount, {_amount('raw')} IS NOT NULL AS valid
FROM (SELECT DISTINCT CAST(Amount AS VARCHAR) AS raw FROM pg_orders
      UNION SELECT DISTINCT CAST(TotalAmount AS VARCHAR) FROM pg_payments) x"""
COERCE_DATES_SQL = BASE_SQL + f"""
SELECT raw, CAST({_date('raw')} AS TIMESTAMP) AS added_date, {_date('raw')} IS NOT NULL AS valid
FROM (SELECT DISTINCT CAST(AddedDate AS VARCHAR) AS raw FROM pg_orders) x"""
INVALID_AMOUNT_ROWS_SQL = BASE_SQL + f"""
SELECT 'pg_orders' AS source_table, row_order, CAST(amount_raw AS VARCHAR) AS raw FROM o WHERE {_amount('amount_raw')} IS NULL
UNION ALL
SELECT 'pg_payments', row_order, CAST(total_amount_raw AS VARCHAR) FROM p WHERE {_amount('total_amount_raw')} IS NULL"""
INVALID_DATE_ROWS_SQL = BASE_SQL + """
SELECT row_order, request_no, CAST(added_date_raw AS VARCHAR) AS raw FROM o
WHERE added_date_raw IS NOT NULL AND added_date IS NULL"""
STATUS_GATEWAY_PROFILE_SQL = """
SELECT 'pg_orders' AS source_table, Status AS status, PGType AS pg_type, CAST(count(*) AS BIGINT) AS rows,
       coalesce(PGType = 'PG-2' AND lower(Status) = 'captured', false) AS counted
FROM pg_orders GROUP BY Status, PGType
UNION ALL
SELECT 'pg_payments', Status, PGType, CAST(count(*) AS BIGINT),
       coalesce(PGType = 'PG-5' AND lower(Status) = 'accepted', false)
FROM pg_payments GROUP BY Status, PGType"""
DUPLICATE_REQUEST_NUMBERS_SQL = """
SELECT RequestNo AS request_no, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (RequestNo, code, Retailer, Status, PGType, Amount, AddedDate, Remarks)) AS BIGINT) AS variants,
       CAST(count(DISTINCT ROW(Status)) AS BIGINT) AS statuses
FROM pg_orders GROUP BY RequestNo HAVING count(*) > 1"""
DUPLICATE_PAYMENT_ROWS_SQL = """
SELECT PaymentId AS payment_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (PaymentId, OrderId, Status, TotalAmount, TotalRefundAmount, PGType, Method, CreatedAt)) AS BIGINT)
         AS variants
FROM pg_payments GROUP BY PaymentId HAVING count(*) > 1"""
TERRITORY_CODE_CONFLICTS_SQL = """
SELECT code, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT ROW(head, asmname)) AS BIGINT) AS pairs,
       count(DISTINCT ROW(head, asmname)) > 1 AS conflicting
FROM asm_territory GROUP BY code HAVING count(*) > 1"""
LATE_PAYMENT_ROWS_SQL = BASE_SQL + """,
w AS (SELECT row_order, payment_id, created_at,
             max(created_at) OVER (ORDER BY row_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
      FROM p)
SELECT row_order, payment_id, created_at, CAST((epoch_us(latest) - epoch_us(created_at)) // 1000000 AS BIGINT) AS lag_seconds
FROM w WHERE created_at < latest - INTERVAL 1 HOUR"""
DAILY_ASM_REPORT_SQL = BASE_SQL + """,
dact AS (
  SELECT CAST(added_date AS DATE) AS day, 'PG-2' AS channel, head, asmname AS asm, retailer, amount FROM ao
  WHERE head IS NOT NULL AND asmname IS NOT NULL AND added_date IS NOT NULL
  UNION ALL
  SELECT CAST(created_at AS DATE), 'PG-5', head, asmname, retailer, total_amount FROM apt
  WHERE head IS NOT NULL AND asmname IS NOT NULL AND created_at IS NOT NULL),
dsum AS (
  SELECT day, head, asm,
         CAST(coalesce(sum(amount) FILTER (WHERE channel = 'PG-2'), 0) AS DECIMAL(28,2)) AS ftd_pg2,
         CAST(count(DISTINCT retailer) FILTER (WHERE channel = 'PG-2') AS BIGINT) AS outlets_pg2,
         CAST(coalesce(sum(amount) FILTER (WHERE channel = 'PG-5'), 0) AS DECIMAL(28,2)) AS ftd_pg5,
         CAST(count(DISTINCT retailer) FILTER (WHERE channel = 'PG-5') AS BIGINT) AS outlets_pg5,
         CAST(count(DISTINCT retailer) AS BIGINT) AS total_outlets
  FROM dact GROUP BY day, head, asm)
SELECT day, head, asm, ftd_pg2, outlets_pg2, ftd_pg5, outlets_pg5, CAST(ftd_pg2 + ftd_pg5 AS DECIMAL(28,2)) AS total_pg,
       total_outlets
FROM dsum WHERE ftd_pg2 > 0 OR ftd_pg5 > 0"""
HOURLY_PG5_BY_ASM_SQL = BASE_SQL + """
SELECT CAST(date_trunc('hour', created_at) AS TIMESTAMP) AS window_start, head, asmname AS asm,
       CAST(sum(total_amount) AS DECIMAL(28,2)) AS ftd_pg5, CAST(count(DISTINCT retailer) AS BIGINT) AS outlets_pg5,
       CAST(count(*) AS BIGINT) AS rows
FROM apt WHERE head IS NOT NULL AND asmname IS NOT NULL
GROUP BY 1, 2, 3"""

# The streaming jobs end at the batch jobs' results once the whole table is read.
STREAMING_ASM_REPORT_SQL = ASM_PG_BUSINESS_REPORT_SQL
STREAMING_PG2_BY_ASM_SQL = CHANNEL_PG2_SQL

UNMATCHED_BY_ORDER_REFERENCE_SQL = BASE_SQL + """
SELECT CASE WHEN order_found THEN 'matched_order'
            WHEN order_id IS NULL THEN 'null'
            WHEN starts_with(upper(order_id), 'TEST') THEN 'test_value'
            WHEN order_id <> trim(order_id, ' ') THEN 'padded'
            WHEN regexp_full_match(order_id, '[0-9]+\\.0+') THEN 'decimal_suffix'
            WHEN regexp_full_match(order_id, '[0-9]+') THEN 'unknown_number'
            ELSE 'other' END AS reference,
       CASE WHEN NOT order_found THEN 'no_order' WHEN NOT mapped THEN 'code_not_mapped' ELSE 'no_head' END AS reason,
       CAST(count(*) AS BIGINT) AS rows, CAST(sum(total_amount) AS DECIMAL(28,2)) AS amount
FROM apt WHERE head IS NULL GROUP BY 1, 2"""
PAYMENT_AMOUNT_MISMATCH_SQL = BASE_SQL + """
SELECT ap.row_order AS payment_row, ap.payment_id, ap.order_id, o.row_order AS order_row, o.amount AS order_amount,
       ap.total_amount, CAST(ap.total_amount - o.amount AS DECIMAL(19,2)) AS difference
FROM ap JOIN o ON ap.order_id = o.request_no
WHERE ap.total_amount <> o.amount"""

# First credited day per outlet and ASM, either channel.
OUTLET_FIRST_SEEN_SQL = BASE_SQL + """,
dact AS (
  SELECT CAST(added_date AS DATE) AS day, 'PG-2' AS channel, head, asmname AS asm, retailer FROM ao
  WHERE head IS NOT NULL AND asmname IS NOT NULL AND added_date IS NOT NULL AND retailer IS NOT NULL
  UNION ALL
  SELECT CAST(created_at AS DATE), 'PG-5', head, asmname, retailer FROM apt
  WHERE head IS NOT NULL AND asmname IS NOT NULL AND created_at IS NOT NULL AND retailer IS NOT NULL)
SELECT head, asm, retailer, min(day) AS first_day, arg_min(channel, (day, channel)) AS first_channel
FROM dact GROUP BY head, asm, retailer"""

# The published report: every report row with the title line.
REPORT_SINK_ROUNDTRIP_SQL = REPORT_TITLE_SQL.replace(
    "SELECT report_date, upper(strftime(report_date, '%d %b %Y')) AS date_label,\n"
    "       'ASM WISE PG BUSINESS WITH MERCHANT COUNT ' || upper(strftime(report_date, '%d %b %Y')) AS title\n"
    "FROM d",
    "SELECT 'ASM WISE PG BUSINESS WITH MERCHANT COUNT ' || upper(strftime(d.report_date, '%d %b %Y')) AS title,\n"
    "       rpt.line_no, rpt.row_kind, rpt.head, rpt.asm, rpt.ftd_pg2, rpt.outlets_pg2, rpt.ftd_pg5, rpt.outlets_pg5,\n"
    "       rpt.total_pg, rpt.total_outlets\n"
    "FROM rpt CROSS JOIN d",
)

# Which header serves each canonical column (the first from the left that
# matches, exactly or in any case as allowed), and whether each table has all
# of its required ones.
INPUT_SCHEMA_CHECK_SQL = """
WITH spec(table_name, canonical, required, any_case) AS (VALUES
  ('asm_territory', 'code', true, false), ('asm_territory', 'head', true, false),
  ('asm_territory', 'asmname', true, false), ('asm_territory', 'parentcode', true, false),
  ('pg_orders', 'RequestNo', true, false), ('pg_orders', 'code', true, false), ('pg_orders', 'Retailer', true, false),
  ('pg_orders', 'Status', true, true), ('pg_orders', 'PGType', true, true), ('pg_orders', 'Amount', true, true),
  ('pg_orders', 'AddedDate', false, true),
  ('pg_payments', 'OrderId', true, false), ('pg_payments', 'Status', true, false),
  ('pg_payments', 'TotalAmount', true, false), ('pg_payments', 'PGType', false, false)),
cols AS (SELECT table_name, column_name, ordinal_position FROM information_schema.columns
         WHERE table_name IN ('asm_territory', 'pg_orders', 'pg_payments')),
m AS (SELECT s.table_name, s.canonical, s.required,
             (SELECT c.column_name FROM cols c
              WHERE c.table_name = s.table_name
                AND (c.column_name = s.canonical OR (s.any_case AND lower(c.column_name) = lower(s.canonical)))
              ORDER BY c.ordinal_position LIMIT 1) AS source_column
      FROM spec s),
t AS (SELECT table_name, bool_and(source_column IS NOT NULL OR NOT required) AS ok FROM m GROUP BY table_name)
SELECT m.table_name, m.canonical, m.required, m.source_column, t.ok FROM m JOIN t ON m.table_name = t.table_name"""

# Weekly money and outlets per ASM with the previous calendar week's total.
ASM_WEEKLY_TREND_SQL = BASE_SQL + """,
wact AS (
  SELECT CAST(date_trunc('week', CAST(added_date AS DATE)) AS DATE) AS week_start, 'PG-2' AS channel, head,
         asmname AS asm, retailer, amount FROM ao
  WHERE head IS NOT NULL AND asmname IS NOT NULL AND added_date IS NOT NULL
  UNION ALL
  SELECT CAST(date_trunc('week', CAST(created_at AS DATE)) AS DATE), 'PG-5', head, asmname, retailer, total_amount
  FROM apt WHERE head IS NOT NULL AND asmname IS NOT NULL AND created_at IS NOT NULL),
traded AS (
  SELECT week_start, head, asm,
         CAST(coalesce(sum(amount) FILTER (WHERE channel = 'PG-2'), 0) AS DECIMAL(28,2)) AS ftd_pg2,
         CAST(coalesce(sum(amount) FILTER (WHERE channel = 'PG-5'), 0) AS DECIMAL(28,2)) AS ftd_pg5,
         CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_pg,
         CAST(count(DISTINCT retailer) AS BIGINT) AS total_outlets
  FROM wact GROUP BY week_start, head, asm),
w AS (
  SELECT * FROM traded UNION ALL
  SELECT CAST(t.week_start + INTERVAL 7 DAY AS DATE), head, asm, 0, 0, 0, 0 FROM traded t
  WHERE t.week_start < (SELECT max(week_start) FROM traded) AND NOT EXISTS (
    SELECT 1 FROM traded n WHERE n.head = t.head AND n.asm = t.asm AND n.week_start = t.week_start + INTERVAL 7 DAY))
SELECT w.week_start, w.head, w.asm, w.ftd_pg2, w.ftd_pg5, w.total_pg, w.total_outlets,
       CAST(coalesce(p.total_pg, 0) AS DECIMAL(28,2)) AS prev_total_pg,
       CAST(w.total_pg - coalesce(p.total_pg, 0) AS DECIMAL(28,2)) AS change_pg
FROM w LEFT JOIN w p ON p.head = w.head AND p.asm = w.asm AND p.week_start = w.week_start - INTERVAL 7 DAY"""


# Both sides of the payment gateway, reduced to one row per order reference before they meet.
ORDER_PAYMENT_RECONCILIATION_SQL = f"""
WITH od AS (SELECT DISTINCT * FROM pg_orders), pd AS (SELECT DISTINCT * FROM pg_payments),
o AS (SELECT CAST(RequestNo AS VARCHAR) AS ref, count(*) AS n, sum(coalesce({_amount('Amount')}, 0)) AS money
      FROM od WHERE PGType = 'PG-5' AND lower(Status) = 'captured' GROUP BY 1),
p AS (SELECT OrderId AS ref, count(*) AS n, sum(coalesce({_amount('TotalAmount')}, 0)) AS money
      FROM pd WHERE PGType = 'PG-5' AND lower(Status) = 'accepted' GROUP BY 1)
SELECT coalesce(o.ref, p.ref) AS order_ref,
       CASE WHEN o.n > 0 AND p.n > 0 THEN CASE WHEN o.money = p.money THEN 'agrees' ELSE 'differs' END
            WHEN o.n > 0 THEN 'not_paid'
            WHEN p.ref IN (SELECT CAST(RequestNo AS VARCHAR) FROM pg_orders) THEN 'not_captured'
            ELSE 'unknown_order' END AS outcome,
       coalesce(o.n, 0) AS order_rows, CAST(coalesce(o.money, 0) AS DECIMAL(28,2)) AS order_amount,
       coalesce(p.n, 0) AS payment_rows, CAST(coalesce(p.money, 0) AS DECIMAL(28,2)) AS payment_amount
FROM o FULL JOIN p ON o.ref = p.ref"""


def _alike(col: str) -> str:
    return f"lower(regexp_replace(regexp_replace(trim({col}, ' '), '\\.0$', ''), '^0+(.)', '\\1'))"


# Keys without a match beside existing keys of another spelling.
KEY_REPAIR_MAP_SQL = BASE_SQL + f""",
lost AS (
  SELECT 'order_id' AS field, order_id AS found, total_amount AS amount FROM mp WHERE NOT order_found
  UNION ALL SELECT 'code', code, amount FROM ao WHERE NOT mapped
  UNION ALL SELECT 'code', code, total_amount FROM apt WHERE NOT mapped),
known AS (SELECT 'order_id' AS field, request_no AS suggested FROM o UNION SELECT 'code', code FROM terr)
SELECT lost.field, lost.found, known.suggested, count(*) AS rows, CAST(sum(lost.amount) AS DECIMAL(28,2)) AS amount
FROM lost JOIN known ON lost.field = known.field AND {_alike('lost.found')} = {_alike('known.suggested')}
GROUP BY 1, 2, 3"""

# Outlets of a month that are missing under the same ASM in the next, complete one.
RETAILER_CHURN_SQL = BASE_SQL + """,
traded AS (
  SELECT CAST(added_date AS DATE) AS day, head, asmname AS asm, retailer, amount FROM ao
  UNION ALL SELECT CAST(created_at AS DATE), head, asmname, retailer, total_amount FROM apt),
m AS (
  SELECT CAST(date_trunc('month', day) AS DATE) AS month, head, asm, retailer,
         CAST(sum(amount) AS DECIMAL(28,2)) AS amount, max(day) AS last_day
  FROM traded WHERE day IS NOT NULL AND head IS NOT NULL AND asm IS NOT NULL AND retailer IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT month, head, asm, retailer, amount,
       EXISTS (SELECT 1 FROM m n WHERE n.retailer = m.retailer AND n.month = m.month + INTERVAL 1 MONTH) AS moved
FROM m
WHERE (SELECT max(last_day) FROM m) >= last_day(CAST(m.month + INTERVAL 1 MONTH AS DATE))
  AND NOT EXISTS (SELECT 1 FROM m n WHERE n.retailer = m.retailer AND n.head = m.head AND n.asm = m.asm
                  AND n.month = m.month + INTERVAL 1 MONTH)"""

# Credited money of order numbers that any order or payment row calls refunded.
REFUNDED_CREDIT_BY_ASM_SQL = BASE_SQL + """,
r AS (SELECT request_no AS ref FROM o WHERE lower(status) = 'refunded'
      UNION SELECT order_id FROM p WHERE lower(status) = 'refunded' AND order_id IS NOT NULL),
credit AS (SELECT head, asmname AS asm, 2 AS channel, request_no AS ref, amount FROM ao
           UNION ALL SELECT head, asmname, 5, order_id, total_amount FROM apt)
SELECT c.head, c.asm, CAST(coalesce(sum(c.amount) FILTER (WHERE channel = 2), 0) AS DECIMAL(28,2)) AS refunded_pg2,
       CAST(coalesce(sum(c.amount) FILTER (WHERE channel = 5), 0) AS DECIMAL(28,2)) AS refunded_pg5,
       count(DISTINCT c.ref) AS refunded_orders, any_value(cmp.total_pg) AS total_pg
FROM credit c JOIN cmp ON c.head = cmp.head AND c.asm = cmp.asm
WHERE c.ref IN (SELECT ref FROM r) GROUP BY c.head, c.asm"""

# Votes of a code's outlets for the pair under which they have most credited rows.
PROPOSE_ASM_FOR_UNMAPPED_CODES_SQL = BASE_SQL + """,
w AS (SELECT code, retailer, amount FROM ao WHERE NOT mapped AND code IS NOT NULL
      UNION ALL SELECT code, retailer, total_amount FROM apt WHERE NOT mapped AND code IS NOT NULL),
v AS (SELECT w.code, a.head, a.asm, count(*) AS support
      FROM (SELECT DISTINCT code, retailer FROM w) w JOIN act a ON a.retailer = w.retailer GROUP BY 1, 2, 3),
best AS (SELECT *, sum(support) OVER (PARTITION BY code) AS known,
                row_number() OVER (PARTITION BY code ORDER BY support DESC, head, asm) AS place FROM v)
SELECT w.code, count(*) AS rows, CAST(sum(amount) AS DECIMAL(28,2)) AS amount, count(DISTINCT retailer) AS outlets,
       any_value(b.head) AS head, any_value(b.asm) AS asm, CAST(coalesce(any_value(b.support), 0) AS BIGINT) AS support,
       CAST(coalesce(any_value(b.known), 0) AS BIGINT) AS known
FROM w LEFT JOIN best b ON b.code = w.code AND b.place = 1 GROUP BY w.code"""

# Unpaid captured orders with the amount of a payment without an order, at most a day before it.
SUGGEST_ORDERS_FOR_PAYMENTS_SQL = BASE_SQL + """,
pairs AS (
  SELECT DISTINCT mp.payment_id, mp.order_id, mp.created_at, o.request_no, o.added_date, o.amount
  FROM mp JOIN o ON mp.total_amount = o.amount AND mp.created_at BETWEEN o.added_date AND o.added_date + INTERVAL 24 HOUR
  WHERE NOT mp.order_found AND o.amount > 0 AND o.pg_type = 'PG-5' AND lower(o.status) = 'captured'
    AND NOT EXISTS (SELECT 1 FROM ap WHERE ap.order_id = o.request_no))
SELECT *, CAST(floor(epoch(created_at - added_date)) AS BIGINT) AS delay_seconds,
       count(*) OVER (PARTITION BY payment_id) = 1 AND count(*) OVER (PARTITION BY request_no) = 1 AS only_choice
FROM pairs"""

# The last row in file order of every order number, and how many rows it has.
STREAMING_CURRENT_ORDERS_SQL = BASE_SQL + """
SELECT request_no, code, retailer, status, pg_type, amount, added_date,
       count(*) OVER (PARTITION BY request_no) AS versions
FROM o QUALIFY row_number() OVER (PARTITION BY request_no ORDER BY row_order DESC) = 1"""
