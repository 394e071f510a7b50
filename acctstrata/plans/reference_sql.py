"""Reference SQL (DuckDB dialect) stating what each query returns.

These statements are an independent, row-by-row restatement of the job definitions
over the raw landed tables, registered as views ``od_extract``, ``od_extract_alt``
and ``extract_files``.  They use regular expressions, ``DISTINCT ON`` and explicit
joins where the Spark jobs use other means, so comparing the two checks both.
They are for testing on small data, not for production runs.
"""

from __future__ import annotations

MISSING = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A')"
DECIMAL_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
TIME_RE = r"( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
ISO_RE = r"([0-9]{4})-([0-9]{2})-([0-9]{2})" + TIME_RE
US_RE = r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})" + TIME_RE

# Landed column of each canonical field, standard layout then alternative layout.
LAYOUT_FIELDS = {
    "acct_no": ("AcctNo", "AccountNumber"),
    "account_status": ("AccountStatus", "AcctStat"),
    "business_flag": ("BusinessFlag", "Business"),
    "od_status": ("ODStatus", "StatCode"),
    "reg_e_flag": ("RegEValue", "RegEFlag"),
    "product_code": ("ProdCode", "ProductCode"),
    "segment": ("Segment", "Segment"),
    "open_date": ("OpenDate", "DateOpened"),
    "total_items": ("TOTALITEMS", "Items"),
    "paid_items": ("PaidItems", "ItemsPaid"),
    "returned_items": ("ReturnedItems", None),
    "deposit_count": ("DepositCount", "NbrDepLastMonth"),
    "deposit_amount": ("DepositAmount", "AmountDepLastMonth"),
    "od_limit": ("ODLimit", "LimitOD"),
    "avg_bal": ("AvgColBal", "AvgCollectedBalance"),
    "swipes": ("swipes", "TranCount"),
    "spend": ("spend", "TransAmt"),
}
CODES = ("acct_no", "account_status", "business_flag", "od_status", "reg_e_flag", "product_code", "segment")
COUNTS = ("total_items", "paid_items", "returned_items", "deposit_count", "swipes")
AMOUNTS = ("deposit_amount", "od_limit", "avg_bal", "spend")
PARSED = ("open_date",) + COUNTS[:3] + ("deposit_count", "deposit_amount", "od_limit", "avg_bal", "swipes", "spend")
FIELD_ORDER = CODES + ("open_date", "total_items", "paid_items", "returned_items", "deposit_count",
                       "deposit_amount", "od_limit", "avg_bal", "swipes", "spend")


def _tok(x: str) -> str:
    return f"CASE WHEN {x} IN {MISSING} THEN NULL ELSE {x} END"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _number(x: str) -> str:
    t = _trim(_tok(x))
    v = f"CASE WHEN regexp_full_match({t}, '{DECIMAL_RE}') THEN TRY_CAST({t} AS DOUBLE) END"
    return f"CASE WHEN isfinite({v}) THEN {v} END"


def _date(x: str) -> str:
    t = _tok(x)
    iso = (
        f"CASE WHEN regexp_full_match({t}, '{ISO_RE}') AND regexp_extract({t}, '{ISO_RE}', 1) <> '0000' "
        f"THEN TRY_CAST(regexp_extract({t}, '{ISO_RE}', 1) || '-' || regexp_extract({t}, '{ISO_RE}', 2) "
        f"|| '-' || regexp_extract({t}, '{ISO_RE}', 3) AS DATE) END"
    )
    us = (
        f"CASE WHEN regexp_full_match({t}, '{US_RE}') AND regexp_extract({t}, '{US_RE}', 3) <> '0000' "
        f"THEN TRY_CAST(printf('%s-%02d-%02d', regexp_extract({t}, '{US_RE}', 3), "
        f"regexp_extract({t}, '{US_RE}', 1)::INT, regexp_extract({t}, '{US_RE}', 2)::INT) AS DATE) END"
    )
    return f"coalesce({iso}, {us})"


def _parsed(field: str, x: str) -> str:
    if field in CODES:
        return _tok(x)
    if field == "open_date":
        return _date(x)
    if field == "deposit_count":
        return f"TRY_CAST(trunc({_number(f'split_part({_tok(x)}, chr(9), 1)')}) AS BIGINT)"
    if field in COUNTS:
        return f"TRY_CAST(trunc({_number(x)}) AS BIGINT)"
    return _number(x)


def _landed_lines() -> str:
    std = ", ".join(f"{v[0]} AS {k}" for k, v in LAYOUT_FIELDS.items())
    alt = ", ".join(f"{v[1] if v[1] else 'NULL::VARCHAR'} AS {k}" for k, v in LAYOUT_FIELDS.items())
    return f"SELECT source_file, line_no, {std} FROM od_extract UNION ALL SELECT source_file, line_no, {alt} FROM od_extract_alt"


def _landed_text() -> str:
    return f"SELECT DISTINCT ON (source_file, line_no) * FROM ({_landed_lines()})"


CLIENT_ID = (
    "CASE WHEN regexp_matches(regexp_extract(source_file, '[^/]*$'), '^[0-9]{4}') "
    "THEN left(regexp_extract(source_file, '[^/]*$'), 4) ELSE '0000' END"
)

# One typed canonical row per distinct landed line.
CANONICAL_ACCOUNTS_SQL = (
    f"SELECT {CLIENT_ID} AS client_id, source_file, line_no, "
    + ", ".join(f"{_parsed(k, k)} AS {k}" for k in FIELD_ORDER)
    + f" FROM ({_landed_text()})"
)

# Every landed line's canonical fields, repeated lines numbered.
LANDED_COPIES_SQL = (
    f"SELECT {CLIENT_ID} AS client_id, source_file, row_number() OVER (PARTITION BY source_file, line_no) AS copy, "
    + ", ".join(f"{_parsed(k, k)} AS {k}" for k in FIELD_ORDER)
    + f" FROM ({_landed_lines()})"
)

# Each distinct landed line as canonical text, with its client id.
LANDED_TEXT_SQL = f"SELECT {CLIENT_ID} AS client_id, * FROM ({_landed_text()})"


def _with(body: str, extra: str = "") -> str:
    return f"WITH accounts AS ({CANONICAL_ACCOUNTS_SQL}){extra} {body}"


def _re(x: str, d) -> str:
    """NumPy-style rounding half to even at d places (None: unrounded)."""
    if d is None:
        return f"({x})"
    return f"(round_even(({x}) * {10 ** d}, 0) / {10 ** d})"


OPEN = "account_status = 'O'"
PERSONAL = "account_status = 'O' AND business_flag = 'P'"
BUSINESS = "account_status = 'O' AND business_flag = 'B'"
NUMS = ("total_items", "paid_items", "returned_items", "deposit_count", "deposit_amount", "od_limit",
        "avg_bal", "swipes", "spend")


def _zero_filled() -> str:
    return ", ".join(f"coalesce({c}, 0) AS {c}" for c in NUMS)


def stratified_sql(cohort: str, key_expr: str, key_name: str, measures: list, outputs: list,
                   zero_fill: bool = True, by=("client_id",), extra_where: str = "",
                   total_key: str = "'Grand Total'") -> str:
    """A per-client stratified summary with a total row, as DuckDB SQL.

    ``measures`` are (name, sql aggregate over masked or plain columns); use ``{m}`` for
    the has-stratum mask.  ``outputs`` are (name, sql over g.* and the total t_*).
    """
    by_list = ", ".join(by)
    by_sel = f"{by_list}, " if by else ""
    src = f"SELECT * REPLACE ({_zero_filled()}) FROM accounts" if zero_fill else "SELECT * FROM accounts"
    where = f"WHERE {cohort}" + (f" AND {extra_where}" if extra_where else "")
    aggs = ", ".join(f"{sql.format(m='(k IS NOT NULL)')} AS {name}" for name, sql in measures)
    join_on = " AND ".join(f"g.{b} = t.{b}" for b in by) if by else "TRUE"
    t_cols = ", ".join(f"{name} AS t_{name}" for name, _ in measures)
    outs = ", ".join(f"{sql} AS {name}" for name, sql in outputs)
    gsel = ", ".join(f"g.{b}" for b in by)
    group_keys = f"{by_list}, k" if by else "k"
    return _with(
        f"SELECT {gsel + ', ' if by else ''}CASE WHEN g.gk = 1 THEN {total_key} ELSE g.k END AS {key_name}, "
        f"g.gk = 1 AS is_total, {outs} "
        f"FROM g JOIN (SELECT {by_sel}{t_cols} FROM g WHERE gk = 1) t ON {join_on} "
        f"WHERE g.gk = 1 OR g.k IS NOT NULL",
        f", base AS (SELECT {key_expr} AS k, * FROM ({src}) {where}), "
        f"g AS (SELECT {by_sel}k, GROUPING(k) AS gk, {aggs} FROM base "
        f"GROUP BY GROUPING SETS (({group_keys}), ({by_list})))",
    )


ACC = ("accounts", "count(CASE WHEN {m} THEN acct_no END)")
ITM = ("items", "coalesce(sum(CASE WHEN {m} THEN total_items END), 0)")
PAD = ("paid_items", "coalesce(sum(CASE WHEN {m} THEN paid_items END), 0)")


def _mean(name, col):
    return (name, f"avg({col})")


def _share(x, t, d, on_zero="NULL"):
    return f"CASE WHEN g.gk = 1 THEN 100.0 WHEN t.{t} = 0 THEN {on_zero} ELSE {_re(f'g.{x} / t.{t} * 100', d)} END"


def _ratio(n, dd, d, scale="", on_zero="0.0"):
    return f"CASE WHEN g.{dd} = 0 THEN {on_zero} ELSE {_re(f'g.{n} / g.{dd}{scale}', d)} END"


NSF_BIN = (
    "CASE WHEN total_items IS NULL OR total_items < 0 THEN NULL WHEN total_items = 0 THEN '0' "
    "WHEN total_items <= 6 THEN '1–6' WHEN total_items <= 12 THEN '7–12' WHEN total_items <= 24 THEN '13–24' "
    "WHEN total_items <= 36 THEN '25–36' WHEN total_items <= 48 THEN '37–48' ELSE '49+' END"
)
DEPOSIT_BIN = (
    "CASE WHEN deposit_count IS NULL OR deposit_count < 0 THEN NULL WHEN deposit_count = 0 THEN '0' "
    "WHEN deposit_count = 1 THEN '1' WHEN deposit_count = 2 THEN '2' WHEN deposit_count <= 5 THEN '3–5' "
    "WHEN deposit_count <= 10 THEN '6–10' ELSE '10+' END"
)


def _nsf(cohort: str, level: str, by=("client_id",)) -> str:
    measures = [ACC, ITM]
    outputs = [("accounts", "g.accounts"), ("pct_accounts", _share("accounts", "t_accounts", 2)),
               ("items", "g.items"), ("pct_items", _share("items", "t_items", 2, "0.0"))]
    if level in ("pay", "behavior"):
        measures.append(PAD)
        outputs += [("paid_items", "g.paid_items"),
                    ("pay_rate_pct", _ratio("paid_items", "items", 1, " * 100"))]
    if level == "behavior":
        for name, col in (("avg_deposit_count", "deposit_count"), ("avg_deposit_amount", "deposit_amount"),
                          ("avg_swipes", "swipes"), ("avg_od_limit", "od_limit")):
            measures.append(_mean(name, col))
            outputs.append((name, _re(f"g.{name}", 2)))
    return stratified_sql(cohort, NSF_BIN, "nsf_bin", measures, outputs, by=by)


NSF_VOLUME_PERSONAL_SQL = _nsf(PERSONAL, "volume")
NSF_VOLUME_BUSINESS_SQL = _nsf(BUSINESS, "volume")
NSF_PAY_PERSONAL_SQL = _nsf(PERSONAL, "pay")
NSF_PAY_BUSINESS_SQL = _nsf(BUSINESS, "pay")
NSF_BEHAVIOR_PERSONAL_SQL = _nsf(PERSONAL, "behavior")
NSF_BEHAVIOR_BUSINESS_SQL = _nsf(BUSINESS, "behavior")
BENCHMARK_NSF_PAY_PERSONAL_SQL = _nsf(PERSONAL, "pay", by=())

NSF_PAY_BY_COHORT_SQL = (
    f"SELECT client_id, 'personal' AS cohort, * EXCLUDE (client_id) FROM ({NSF_PAY_PERSONAL_SQL}) "
    f"UNION ALL SELECT client_id, 'business' AS cohort, * EXCLUDE (client_id) FROM ({NSF_PAY_BUSINESS_SQL})"
)

_PAY_OUT = [("accounts", "g.accounts"), ("pct_accounts", _share("accounts", "t_accounts", 2)),
            ("items", "g.items"), ("pct_items", _share("items", "t_items", 2)),
            ("paid_items", "g.paid_items"), ("pay_ratio", _ratio("paid_items", "items", 2))]

ACCOUNT_STATUS_SUMMARY_SQL = stratified_sql("TRUE", "account_status", "account_status",
                                            [ACC, ITM, PAD], _PAY_OUT)

ACCOUNT_TYPE_SUMMARY_SQL = (
    "SELECT client_id, business_flag, is_total, CASE WHEN is_total THEN 'Grand Total' "
    "WHEN business_flag = 'P' THEN 'Personal' WHEN business_flag = 'B' THEN 'Business' "
    "ELSE business_flag END AS account_type, * EXCLUDE (client_id, business_flag, is_total) FROM ("
    + stratified_sql(OPEN, "business_flag", "business_flag", [ACC, ITM, PAD], _PAY_OUT) + ")"
)


def _floor_share(x, t):
    return (f"CASE WHEN g.gk = 1 THEN CASE WHEN t.{t} = 0 THEN 0.0 ELSE 100.0 END "
            f"ELSE g.{x} / greatest(t.{t}, 1) * 100 END")


ACCOUNT_TYPE_DEPOSIT_PROFILE_SQL = stratified_sql(
    OPEN, "coalesce(business_flag, 'Unknown')", "business_flag",
    [ACC, ITM, PAD, ("avg_deposit_count", "avg(deposit_count)"),
     ("median_deposit_count", "median(deposit_count)"),
     ("avg_deposit_amount", "avg(deposit_amount)"), ("median_deposit_amount", "median(deposit_amount)")],
    [("accounts", "g.accounts"), ("pct_accounts", _floor_share("accounts", "t_accounts")),
     ("items", "g.items"), ("pct_items", _floor_share("items", "t_items")),
     ("paid_items", "g.paid_items"), ("pay_ratio", _ratio("paid_items", "items", None)),
     ("avg_deposit_count", "g.avg_deposit_count"), ("median_deposit_count", "g.median_deposit_count"),
     ("avg_deposit_amount", "g.avg_deposit_amount"), ("median_deposit_amount", "g.median_deposit_amount")],
    zero_fill=False,
)


def _deposit(cohort):
    return stratified_sql(
        cohort, DEPOSIT_BIN, "deposit_bin",
        [ACC, ("avg_deposit_amount", "avg(deposit_amount)"), ("avg_deposit_count", "avg(deposit_count)"),
         ("median_deposit_count", "median(deposit_count)")],
        [("accounts", "g.accounts"), ("pct_accounts", _share("accounts", "t_accounts", 2)),
         ("avg_deposit_amount", "g.avg_deposit_amount"), ("avg_deposit_count", "g.avg_deposit_count"),
         ("median_deposit_count", "g.median_deposit_count")],
    )


DEPOSIT_DISTRIBUTION_PERSONAL_SQL = _deposit(PERSONAL)
DEPOSIT_DISTRIBUTION_BUSINESS_SQL = _deposit(BUSINESS)


def _od_status(cohort):
    return stratified_sql(
        cohort, "od_status", "od_status", [ACC, ITM, PAD],
        [("accounts", "g.accounts"), ("pct_accounts", _share("accounts", "t_accounts", 2)),
         ("items", "g.items"), ("pct_items", _share("items", "t_items", 2, "0.0")),
         ("paid_items", "g.paid_items"), ("pay_ratio", _ratio("paid_items", "items", 4))],
    )


OD_STATUS_PERSONAL_SQL = _od_status(PERSONAL)
OD_STATUS_BUSINESS_SQL = _od_status(BUSINESS)

REG_E_DISTRIBUTION_SQL = stratified_sql(
    PERSONAL, "reg_e_flag", "reg_e_flag", [ACC],
    [("accounts", "g.accounts"), ("pct_accounts", _share("accounts", "t_accounts", 2))],
)


def _eligibility(cohort, digits):
    elig = "CASE WHEN od_status = 'ODP Account' THEN 'Eligible' ELSE 'Ineligible' END"
    return _with(
        "SELECT g.client_id, CASE WHEN g.gk = 1 THEN 'Grand Total' ELSE g.eligibility END AS eligibility, "
        "CASE WHEN g.gk = 1 THEN NULL ELSE g.reg_e_flag END AS reg_e_flag, g.gk = 1 AS is_total, g.accounts, "
        f"CASE WHEN g.gk = 1 THEN 100.0 WHEN t.accounts = 0 THEN NULL "
        f"ELSE {_re('g.accounts / t.accounts * 100', digits)} END AS pct_accounts "
        "FROM g JOIN (SELECT client_id, accounts FROM g WHERE gk = 1) t USING (client_id) "
        "WHERE g.gk = 1 OR g.reg_e_flag IS NOT NULL",
        f", base AS (SELECT client_id, {elig} AS eligibility, reg_e_flag, acct_no FROM accounts WHERE {cohort}), "
        "g AS (SELECT client_id, eligibility, reg_e_flag, GROUPING(eligibility) AS gk, "
        "count(CASE WHEN reg_e_flag IS NOT NULL THEN acct_no END) AS accounts FROM base "
        "GROUP BY GROUPING SETS ((client_id, eligibility, reg_e_flag), (client_id)))",
    )


REG_E_ELIGIBILITY_PERSONAL_SQL = _eligibility(PERSONAL, 2)
REG_E_ELIGIBILITY_BUSINESS_SQL = _eligibility(BUSINESS, None)


def _od_limit(cohort, zero_fill, pct_digits, items_zero, ratio_digits, ratio_zero, extra=""):
    inner = stratified_sql(
        cohort, "od_limit", "od_limit",
        [ACC, ITM, PAD, _mean("avg_deposit_count", "deposit_count"),
         _mean("avg_deposit_amount", "deposit_amount"), _mean("avg_swipes", "swipes")],
        [("od_limit_label", "CASE WHEN g.gk = 1 THEN 'Grand Total' ELSE CAST(TRY_CAST(trunc(g.k) AS BIGINT) AS VARCHAR) END"),
         ("accounts", "g.accounts"), ("pct_accounts", _share("accounts", "t_accounts", pct_digits)),
         ("items", "g.items"), ("pct_items", _share("items", "t_items", pct_digits, items_zero)),
         ("paid_items", "g.paid_items"), ("pay_ratio", _ratio("paid_items", "items", ratio_digits, "", ratio_zero)),
         ("avg_deposit_count", "g.avg_deposit_count"), ("avg_deposit_amount", "g.avg_deposit_amount"),
         ("avg_swipes", "g.avg_swipes")],
        zero_fill=zero_fill, extra_where=extra, total_key="NULL",
    )
    return inner


OD_LIMIT_PERSONAL_SQL = _od_limit(PERSONAL, True, 2, "0.0", 4, "0.0")
OD_LIMIT_BUSINESS_SQL = _od_limit(BUSINESS, False, None, "NULL", None, "NULL", "od_limit IS NOT NULL")

REG_E_BEHAVIOR_SQL = stratified_sql(
    PERSONAL, "reg_e_flag", "reg_e_flag",
    [ACC, ITM, PAD, _mean("avg_deposit_count", "deposit_count"), _mean("avg_deposit_amount", "deposit_amount"),
     _mean("avg_od_limit", "od_limit"), _mean("avg_swipes", "swipes")],
    [("accounts", "g.accounts"), ("pct_accounts", _share("accounts", "t_accounts", None)),
     ("items", "g.items"), ("pct_items", _share("items", "t_items", None)),
     ("paid_items", "g.paid_items"), ("pay_ratio", _ratio("paid_items", "items", None, "", "NULL")),
     ("avg_deposit_count", "g.avg_deposit_count"), ("avg_deposit_amount", "g.avg_deposit_amount"),
     ("avg_od_limit", "g.avg_od_limit"), ("avg_swipes", "g.avg_swipes")],
    zero_fill=False,
)

YEAR_BIN = ("CASE WHEN year(open_date) < 2010 THEN '<2010' WHEN year(open_date) <= 2025 "
            "THEN CAST(year(open_date) AS VARCHAR) ELSE '2025+' END")
DATED = f"{PERSONAL} AND open_date IS NOT NULL AND reg_e_flag IS NOT NULL"

REG_E_BY_YEAR_SQL = _with(
    "SELECT client_id, CASE WHEN GROUPING(year_bin) = 1 THEN 'Grand Total' ELSE year_bin END AS year_bin, "
    "GROUPING(year_bin) = 1 AS is_total, count(acct_no) AS accounts, "
    "count(CASE WHEN reg_e_flag = 'Y' THEN acct_no END) AS opt_in_accounts, "
    "CASE WHEN count(acct_no) = 0 THEN 0.0 ELSE "
    + _re("count(CASE WHEN reg_e_flag = 'Y' THEN acct_no END) / count(acct_no) * 100", 1)
    + " END AS opt_in_pct FROM (SELECT *, " + YEAR_BIN + f" AS year_bin FROM accounts WHERE {DATED}) "
    "GROUP BY GROUPING SETS ((client_id, year_bin), (client_id))"
)

REG_E_YEAR_FLAG_COUNTS_SQL = _with(
    "SELECT y.client_id, y.year_bin, f.reg_e_flag, FALSE AS is_total, coalesce(c.accounts, 0) AS accounts "
    "FROM (SELECT DISTINCT client_id, year_bin FROM d) y JOIN (SELECT DISTINCT client_id, reg_e_flag FROM d) f "
    "USING (client_id) LEFT JOIN (SELECT client_id, year_bin, reg_e_flag, count(acct_no) AS accounts FROM d "
    "GROUP BY ALL) c ON c.client_id = y.client_id AND c.year_bin = y.year_bin AND c.reg_e_flag = f.reg_e_flag "
    "UNION ALL SELECT client_id, 'Grand Total', reg_e_flag, TRUE, count(acct_no) FROM d GROUP BY client_id, reg_e_flag",
    f", d AS (SELECT *, {YEAR_BIN} AS year_bin FROM accounts WHERE {DATED})",
)

OPT_IN = ("CASE WHEN lower(regexp_replace(reg_e_flag, '^\\s+|\\s+$', '', 'g')) IN ('y', 'yes', 'opt-in', 'opt in') "
          "THEN 'true' WHEN lower(regexp_replace(reg_e_flag, '^\\s+|\\s+$', '', 'g')) IN "
          "('n', 'no', 'opt-out', 'opt out', 'default opt out') THEN 'false' ELSE 'unknown' END")

OPT_IN_DISTRIBUTION_SQL = stratified_sql(
    PERSONAL, OPT_IN, "opt_in", [ACC],
    [("accounts", "g.accounts"), ("pct_accounts", _share("accounts", "t_accounts", 2))],
    zero_fill=False,
)

APPROX_DEPOSIT_MEDIANS_ACCOUNTS_SQL = stratified_sql(
    PERSONAL, DEPOSIT_BIN, "deposit_bin", [ACC],
    [("accounts", "g.accounts")],
)

# Features, KPIs and profiles.
NET = "coalesce(paid_items + returned_items, paid_items, returned_items)"
FEATURES_SQL = (
    f"SELECT *, CASE WHEN net_od_items > 0 THEN returned_items / net_od_items END AS return_ratio FROM "
    f"(SELECT *, {NET} AS net_od_items, "
    f"CASE WHEN {OPT_IN} = 'true' THEN TRUE WHEN {OPT_IN} = 'false' THEN FALSE END AS opted_in FROM accounts)"
)
FREQ_BAND = ("CASE WHEN coalesce(net_od_items, 0) <= 0 THEN '0' WHEN net_od_items <= 3 THEN '1–3' "
             "WHEN net_od_items <= 6 THEN '4–6' WHEN net_od_items <= 12 THEN '7–12' ELSE '13+' END")

ACCOUNT_FEATURES_SQL = _with(
    "SELECT source_file, line_no, client_id, net_od_items, "
    "CASE WHEN swipes > 0 THEN net_od_items / swipes END AS od_usage_rate, return_ratio, "
    "coalesce(avg_bal, 0) < 100 AND coalesce(net_od_items, 0) > 0 AS low_balance_od, "
    "coalesce(net_od_items, 0) > 6 AS frequent_user, coalesce(return_ratio > 0.5, FALSE) AS high_return_ratio, "
    f"{FREQ_BAND} AS od_frequency_band, opted_in, "
    "CASE WHEN od_status = 'ODP Account' THEN 'Eligible' ELSE 'Ineligible' END AS eligibility FROM f",
    f", f AS ({FEATURES_SQL})",
)

KPI_AGGS = (
    "count(DISTINCT acct_no) AS accounts, avg(CASE WHEN opted_in THEN 1.0 WHEN NOT opted_in THEN 0.0 END) AS reg_e_rate, "
    "avg(swipes) AS avg_swipes, avg(spend) AS avg_spend, "
    "avg(CASE WHEN net_od_items > 0 THEN 1.0 ELSE 0.0 END) AS any_od_rate, avg(net_od_items) AS avg_net_od_items, "
    "avg(CASE WHEN coalesce(net_od_items, 0) > 6 THEN 1.0 ELSE 0.0 END) AS frequent_user_rate, "
    "avg(return_ratio) AS avg_return_ratio, avg(avg_bal) AS avg_bal, avg(od_limit) AS avg_od_limit"
)
PORTFOLIO_KPIS_SQL = _with(f"SELECT client_id, {KPI_AGGS} FROM f GROUP BY client_id", f", f AS ({FEATURES_SQL})")
SEGMENT_KPIS_SQL = _with(f"SELECT client_id, segment, {KPI_AGGS} FROM f WHERE segment IS NOT NULL GROUP BY ALL",
                         f", f AS ({FEATURES_SQL})")
FREQUENCY_BAND_KPIS_SQL = _with(
    f"SELECT client_id, {FREQ_BAND} AS od_frequency_band, {KPI_AGGS} FROM f GROUP BY ALL",
    f", f AS ({FEATURES_SQL})")

RISK_FLAG_SUMMARY_SQL = _with(
    "SELECT client_id, count(*) AS rows, "
    "count(*) FILTER (WHERE coalesce(net_od_items, 0) > 6) AS frequent_users, "
    "count(*) FILTER (WHERE coalesce(net_od_items, 0) > 6) / count(*) * 100 AS frequent_user_pct, "
    "count(*) FILTER (WHERE return_ratio > 0.5) AS high_return_ratio_accounts, "
    "count(*) FILTER (WHERE return_ratio > 0.5) / count(*) * 100 AS high_return_ratio_pct, "
    "count(*) FILTER (WHERE coalesce(avg_bal, 0) < 100 AND coalesce(net_od_items, 0) > 0) AS low_balance_od_accounts, "
    "count(*) FILTER (WHERE coalesce(avg_bal, 0) < 100 AND coalesce(net_od_items, 0) > 0) / count(*) * 100 "
    "AS low_balance_od_pct FROM f GROUP BY client_id",
    f", f AS ({FEATURES_SQL})",
)

OD_FREQUENCY_DISTRIBUTION_SQL = _with(
    "SELECT c.client_id, b.band AS od_frequency_band, b.band_order, count(f.client_id) AS rows "
    "FROM (SELECT DISTINCT client_id FROM accounts) c CROSS JOIN "
    "(VALUES ('0', 1), ('1–3', 2), ('4–6', 3), ('7–12', 4), ('13+', 5)) b(band, band_order) "
    f"LEFT JOIN (SELECT client_id, {FREQ_BAND} AS band FROM f) f ON f.client_id = c.client_id AND f.band = b.band "
    "GROUP BY ALL",
    f", f AS ({FEATURES_SQL})",
)

PAID_VS_RETURNED_SQL = _with(
    "SELECT client_id, coalesce(sum(paid_items), 0)::BIGINT AS paid_items, "
    "coalesce(sum(returned_items), 0)::BIGINT AS returned_items FROM accounts GROUP BY client_id"
)

FREQUENT_USER_RATE_SQL = _with(
    "SELECT client_id, segment, count(*) AS rows, "
    "avg(CASE WHEN coalesce(net_od_items, 0) > 6 THEN 1.0 ELSE 0.0 END) AS frequent_user_rate "
    "FROM f WHERE segment IS NOT NULL GROUP BY ALL",
    f", f AS ({FEATURES_SQL})",
)

KEY_METRICS_SQL = _with(
    "SELECT client_id, count(*) FILTER (WHERE total_items > 0) AS accounts_with_items, "
    "coalesce(sum(spend), 0.0) AS total_spend, count(*) FILTER (WHERE account_status = 'O') AS active_accounts "
    "FROM accounts GROUP BY client_id"
)

EMPTY_COHORT_CHECK_SQL = _with(
    "SELECT client_id, cohort, rows, rows = 0 AS is_empty FROM ("
    f"SELECT client_id, 'personal' AS cohort, count(*) FILTER (WHERE {PERSONAL}) AS rows FROM accounts GROUP BY 1 "
    f"UNION ALL SELECT client_id, 'business', count(*) FILTER (WHERE {BUSINESS}) FROM accounts GROUP BY 1)"
)

STATUS_VALUE_COUNTS_SQL = _with(
    "SELECT client_id, rank::INT AS rank, account_status, rows FROM (SELECT client_id, account_status, count(*) AS rows, "
    "row_number() OVER (PARTITION BY client_id ORDER BY count(*) DESC, account_status ASC NULLS LAST) AS rank "
    "FROM accounts GROUP BY client_id, account_status) WHERE rank <= 10"
)

FREQUENT_VALUES_SQL = _with(
    "SELECT client_id, column_name, (row_number() OVER (PARTITION BY client_id, column_name ORDER BY rows DESC, value NULLS LAST))::INT AS rank, "
    "value, rows, rows / n * 100.0 AS pct_rows FROM (" + " UNION ALL ".join(
        f"SELECT client_id, '{c}' AS column_name, {c}::VARCHAR AS value, count(*) AS rows FROM accounts GROUP BY ALL" for c in LAYOUT_FIELDS
    ) + ") JOIN (SELECT client_id, count(*) AS n FROM accounts GROUP BY client_id) USING (client_id) WHERE rows >= 0.01 * n"
)

CODE_DOMAINS_SQL = _with(
    " UNION ALL ".join(
        f"SELECT client_id, '{c}' AS column_name, list_sort(list_distinct(list({c}))) AS distinct_values, "
        f"len(list_distinct(list({c})))::INT AS n_values FROM accounts GROUP BY client_id"
        for c in ("account_status", "business_flag", "od_status", "reg_e_flag")
    )
)

_PROFILE_TYPES = {**{c: "string" for c in CODES}, "open_date": "date",
                  **{c: "bigint" for c in COUNTS}, **{c: "double" for c in AMOUNTS}}
EXTRACT_PROFILE_SQL = _with(
    " UNION ALL ".join(
        f"SELECT client_id, '{c}' AS column_name, '{_PROFILE_TYPES[c]}' AS data_type, count(*) AS rows, "
        f"17 AS columns, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
        f"count(*) FILTER (WHERE {c} IS NULL) / count(*) * 100 AS null_pct FROM accounts GROUP BY client_id"
        for c in FIELD_ORDER
    )
)

FIELD_PARSE_FAILURES_SQL = (
    f"WITH t AS ({LANDED_TEXT_SQL}) "
    + " UNION ALL ".join(
        f"SELECT client_id, '{c}' AS field, count(*) AS lines, "
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN {MISSING}) AS present, "
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN {MISSING} AND ({_parsed(c, c)}) IS NULL) AS failed, "
        f"CASE WHEN count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN {MISSING}) = 0 THEN NULL ELSE "
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN {MISSING} AND ({_parsed(c, c)}) IS NULL) * 100.0 / "
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN {MISSING}) END AS fail_pct FROM t GROUP BY client_id"
        for c in PARSED
    )
)

INGEST_EXTRACTS_SQL = CANONICAL_ACCOUNTS_SQL

EXTRACT_PREVIEW_SQL = _with(
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY line_no) AS rn "
    "FROM accounts) WHERE rn <= 5"
)

SOURCE_CLIENT_IDS_SQL = (
    f"SELECT source_file, regexp_extract(source_file, '[^/]*$') AS file_name, {CLIENT_ID} AS client_id FROM ("
    "SELECT source_file FROM od_extract UNION SELECT source_file FROM od_extract_alt "
    "UNION SELECT source_file FROM extract_files)"
)

APPROX_DISTINCT_ACCOUNTS_EXACT_SQL = _with(
    "SELECT client_id, count(acct_no) AS exact_rows, count(DISTINCT acct_no) AS approx_accounts "
    "FROM accounts GROUP BY client_id"
)

# Findings over reports.
ITEM_DISPOSITION_SQL = (
    "SELECT client_id, account_status, items, paid_items, items - paid_items AS returned_items, "
    f"CASE WHEN items = 0 THEN 0.0 ELSE {_re('paid_items / items * 100', 1)} END AS pct_paid, "
    f"CASE WHEN items = 0 THEN 0.0 ELSE 100 - {_re('paid_items / items * 100', 1)} END AS pct_returned "
    f"FROM ({ACCOUNT_STATUS_SUMMARY_SQL}) WHERE NOT is_total"
)

TOP_STATUSES_SQL = (
    "SELECT client_id, rank::INT AS rank, account_status, items, pct_items FROM (SELECT *, row_number() OVER "
    "(PARTITION BY client_id ORDER BY items DESC, account_status ASC) AS rank "
    f"FROM ({ACCOUNT_STATUS_SUMMARY_SQL}) WHERE NOT is_total) WHERE rank <= 3"
)

SHARE_GAP_SQL = (
    "SELECT client_id, business_flag, pct_accounts, pct_items, pct_items - pct_accounts AS gap, "
    "CASE WHEN pct_items - pct_accounts > 5 THEN 'more' WHEN pct_items - pct_accounts < -5 THEN 'fewer' END "
    f"AS direction FROM ({ACCOUNT_TYPE_DEPOSIT_PROFILE_SQL}) WHERE NOT is_total"
)

_DEP_ORDER = "list_position(['0', '1', '2', '3–5', '6–10', '10+'], deposit_bin)"


def _deposit_highlights(sql, kind):
    return (
        f"SELECT client_id, '{kind}' AS cohort, max(accounts) FILTER (WHERE is_total) AS accounts, "
        "max(avg_deposit_amount) FILTER (WHERE is_total) AS avg_deposit_amount, "
        f"arg_max(deposit_bin, accounts * 100 - {_DEP_ORDER}) FILTER (WHERE NOT is_total) AS modal_bin, "
        "coalesce(max(pct_accounts) FILTER (WHERE deposit_bin = '0'), 0.0) AS pct_zero, "
        "coalesce(max(pct_accounts) FILTER (WHERE deposit_bin = '10+'), 0.0) AS pct_over_10 "
        f"FROM ({sql}) GROUP BY client_id"
    )


DEPOSIT_HIGHLIGHTS_SQL = (_deposit_highlights(DEPOSIT_DISTRIBUTION_PERSONAL_SQL, "personal") + " UNION ALL "
                          + _deposit_highlights(DEPOSIT_DISTRIBUTION_BUSINESS_SQL, "business"))


def _nsf_tail(sql, kind):
    return (
        f"SELECT client_id, '{kind}' AS cohort, coalesce(max(accounts) FILTER (WHERE nsf_bin = '0'), 0) AS zero_accounts, "
        "coalesce(max(pct_accounts) FILTER (WHERE nsf_bin = '0'), 0.0) AS zero_pct, "
        "coalesce(sum(accounts) FILTER (WHERE nsf_bin IN ('37–48', '49+')), 0)::BIGINT AS high_accounts, "
        + _re("coalesce(sum(pct_accounts) FILTER (WHERE nsf_bin IN ('37–48', '49+')), 0.0)", 2)
        + f" AS high_pct FROM ({sql}) GROUP BY client_id"
    )


NSF_TAIL_SQL = (_nsf_tail(NSF_VOLUME_PERSONAL_SQL, "personal") + " UNION ALL "
                + _nsf_tail(NSF_VOLUME_BUSINESS_SQL, "business"))

_NSF_ORDER = "list_position(['0', '1–6', '7–12', '13–24', '25–36', '37–48', '49+'], nsf_bin)"


def _concentration(sql, kind):
    return (
        f"SELECT client_id, '{kind}' AS cohort, string_agg(nsf_bin, ', ' ORDER BY rk) AS top_bins, "
        + _re("sum(pct_items)", 2) + " AS top_pct FROM (SELECT *, row_number() OVER (PARTITION BY client_id "
        f"ORDER BY pct_items DESC, {_NSF_ORDER}) AS rk FROM ({sql}) WHERE NOT is_total) WHERE rk <= 2 GROUP BY client_id"
    )


NSF_CONCENTRATION_SQL = (_concentration(NSF_VOLUME_PERSONAL_SQL, "personal") + " UNION ALL "
                         + _concentration(NSF_VOLUME_BUSINESS_SQL, "business"))

ZERO_NSF_GAP_SQL = (
    "SELECT client_id, b AS business_zero_pct, p AS personal_zero_pct, abs(b - p) AS gap, "
    "CASE WHEN b > p THEN 'more' ELSE 'fewer' END AS direction FROM (SELECT client_id, "
    "coalesce(max(pct_accounts) FILTER (WHERE cohort = 'business' AND nsf_bin = '0'), 0.0) AS b, "
    "coalesce(max(pct_accounts) FILTER (WHERE cohort = 'personal' AND nsf_bin = '0'), 0.0) AS p FROM ("
    f"SELECT 'personal' AS cohort, * FROM ({NSF_VOLUME_PERSONAL_SQL}) UNION ALL "
    f"SELECT 'business' AS cohort, * FROM ({NSF_VOLUME_BUSINESS_SQL})) GROUP BY client_id)"
)

PAY_RATIO_GAP_SQL = (
    "SELECT client_id, p AS personal_pay_ratio, b AS business_pay_ratio, b - p AS diff, "
    "CASE WHEN b - p > 0 THEN 'better' ELSE 'worse' END AS direction FROM ("
    f"SELECT p.client_id, CASE WHEN p.items = 0 THEN 0.0 ELSE {_re('p.paid_items / p.items', 4)} END AS p, "
    f"CASE WHEN b.items = 0 THEN 0.0 ELSE {_re('b.paid_items / b.items', 4)} END AS b "
    f"FROM ({NSF_PAY_PERSONAL_SQL}) p JOIN ({NSF_PAY_BUSINESS_SQL}) b ON p.client_id = b.client_id "
    "AND p.is_total AND b.is_total)"
)

BEHAVIOR_CONTRAST_SQL = (
    "SELECT client_id, max(avg_deposit_count) FILTER (WHERE nsf_bin = '0') AS zero_avg_deposit_count, "
    "max(avg_swipes) FILTER (WHERE nsf_bin = '0') AS zero_avg_swipes, "
    "max(avg_deposit_count) FILTER (WHERE nsf_bin = '49+') AS high_avg_deposit_count, "
    "max(avg_swipes) FILTER (WHERE nsf_bin = '49+') AS high_avg_swipes "
    f"FROM ({NSF_BEHAVIOR_PERSONAL_SQL}) GROUP BY client_id"
)

RUN_MANIFEST_ROWS_SQL = (
    f"SELECT {CLIENT_ID} AS client_id, source_file, regexp_extract(source_file, '[^/]*$') AS file_name, "
    "count(DISTINCT line_no) AS rows FROM (SELECT source_file, line_no FROM od_extract UNION ALL "
    "SELECT source_file, line_no FROM od_extract_alt) GROUP BY source_file"
)

LATE_DELIVERIES_SQL = (
    f"SELECT delivery_id, source_file, {CLIENT_ID} AS client_id, extract_date, received_at, "
    "date_diff('day', extract_date, CAST(received_at AS DATE)) AS lag_days, "
    "coalesce(date_diff('day', extract_date, CAST(received_at AS DATE)) > 7, FALSE) AS is_late FROM ("
    "SELECT *, TRY_CAST(strptime(NULLIF(regexp_extract(regexp_extract(source_file, '[^/]*$'), '([0-9]{8})', 1), ''), "
    "'%Y%m%d') AS DATE) AS extract_date FROM extract_files)"
)

DELIVERY_RELOAD_SUMMARY_SQL = (
    f"SELECT {CLIENT_ID} AS client_id, source_file, coalesce(d.deliveries, 0) AS deliveries, "
    "l.landed_rows, l.distinct_lines, l.landed_rows - l.distinct_lines AS repeated_lines FROM ("
    "SELECT source_file, count(*) AS landed_rows, count(DISTINCT line_no) AS distinct_lines FROM ("
    "SELECT source_file, line_no FROM od_extract UNION ALL SELECT source_file, line_no FROM od_extract_alt) "
    "GROUP BY source_file) l LEFT JOIN (SELECT source_file, count(*) AS deliveries FROM extract_files "
    "GROUP BY source_file) d USING (source_file)"
)

CLIENT_NSF_PAY_VS_BENCHMARK_SQL = (
    "SELECT c.client_id, c.nsf_bin, c.is_total, c.accounts, c.pct_accounts, b.pct_accounts AS benchmark_pct_accounts, "
    "c.pct_items, b.pct_items AS benchmark_pct_items, c.pay_rate_pct, b.pay_rate_pct AS benchmark_pay_rate_pct, "
    "c.pay_rate_pct - b.pay_rate_pct AS pay_rate_gap "
    f"FROM ({NSF_PAY_PERSONAL_SQL}) c LEFT JOIN ({BENCHMARK_NSF_PAY_PERSONAL_SQL}) b "
    "ON c.nsf_bin = b.nsf_bin AND c.is_total = b.is_total"
)

REPEATED_ACCOUNTS_SQL = _with(
    "SELECT client_id, sum(n)::BIGINT AS lines, coalesce(sum(n) FILTER (WHERE acct_no IS NULL), 0)::BIGINT "
    "AS lines_without_account, count(acct_no) AS distinct_accounts, "
    "count(*) FILTER (WHERE acct_no IS NOT NULL AND n > 1) AS repeated_accounts, "
    "coalesce(sum(n) FILTER (WHERE acct_no IS NOT NULL AND n > 1), 0)::BIGINT AS lines_on_repeated, "
    "coalesce(sum(n) FILTER (WHERE acct_no IS NOT NULL AND NOT regexp_matches(acct_no, '[1-9]')), 0)::BIGINT "
    "AS placeholder_lines FROM (SELECT client_id, acct_no, count(*) AS n FROM accounts GROUP BY ALL) GROUP BY client_id"
)

def _alias_values() -> str:
    from acctstrata.schema import alias_lookup

    return ", ".join(f"('{k}', '{v}')" for k, v in sorted(alias_lookup().items()))


_HEADER_FIELDS = (
    "WITH f AS (SELECT delivery_id, source_file, pos::INT AS position, "
    "regexp_replace(regexp_replace(field, '^\ufeff', ''), '^\\s+|\\s+$', '', 'g') AS t "
    "FROM (SELECT delivery_id, source_file, unnest(string_split(header_line, ',')) AS field, "
    "generate_subscripts(string_split(header_line, ','), 1) AS pos FROM extract_files)), "
    "r AS (SELECT *, CASE WHEN length(t) >= 2 AND starts_with(t, '\"') AND ends_with(t, '\"') "
    "THEN substr(t, 2, length(t) - 2) ELSE t END AS raw_header FROM f), "
    "n AS (SELECT *, regexp_replace(lower(regexp_replace(raw_header, '^\\s+|\\s+$', '', 'g')), '[ _]', '', 'g') "
    "AS normalized FROM r), "
    f"a AS (SELECT * FROM (VALUES {_alias_values()}) v(alias, canonical)), "
    "c AS (SELECT n.*, a.canonical FROM n LEFT JOIN a ON n.normalized = a.alias) "
)

DELIVERY_HEADERS_SQL = (
    _HEADER_FIELDS
    + "SELECT delivery_id, source_file, position, raw_header, normalized, canonical, "
    "canonical IS NOT NULL AND count(*) OVER (PARTITION BY delivery_id, canonical) > 1 AS doubled FROM c"
)

DELIVERY_VALIDATION_SQL = (
    _HEADER_FIELDS
    + ", req AS (SELECT * FROM (VALUES ('acct_no'), ('account_status'), ('business_flag'), ('total_items'), "
    "('paid_items')) v(col)), d AS (SELECT DISTINCT delivery_id, source_file FROM extract_files), "
    "miss AS (SELECT d.delivery_id, list_sort(list(req.col)) AS missing FROM d CROSS JOIN req "
    "WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.delivery_id = d.delivery_id AND c.canonical = req.col) "
    "GROUP BY d.delivery_id), "
    "dbl AS (SELECT delivery_id, list_sort(list(canonical)) AS doubled FROM (SELECT delivery_id, canonical "
    "FROM c WHERE canonical IS NOT NULL GROUP BY ALL HAVING count(*) > 1) GROUP BY delivery_id) "
    "SELECT d.delivery_id, d.source_file, coalesce(miss.missing, []::VARCHAR[]) AS missing, "
    "coalesce(dbl.doubled, []::VARCHAR[]) AS doubled, "
    "len(coalesce(miss.missing, []::VARCHAR[])) = 0 AND len(coalesce(dbl.doubled, []::VARCHAR[])) = 0 AS passes "
    "FROM d LEFT JOIN miss USING (delivery_id) LEFT JOIN dbl USING (delivery_id)"
)

REPORT_DISPLAY_TEXT_SQL = (
    "SELECT client_id, account_status, is_total, "
    "coalesce(format('{:,}', accounts), '') AS accounts, "
    "coalesce(format('{:.1f}%', pct_accounts), '') AS pct_accounts, "
    "coalesce(format('{:,}', items), '') AS items, "
    "coalesce(format('{:.1f}%', pct_items), '') AS pct_items, "
    "coalesce(format('{:,}', paid_items), '') AS paid_items, "
    "coalesce(format('{:.2f}', pay_ratio), '') AS pay_ratio "
    f"FROM ({ACCOUNT_STATUS_SUMMARY_SQL})"
)

# The manifest of a run on the current date.
RUN_MANIFEST_SQL = (
    "SELECT client_id, source_file, file_name, rows, current_date AS report_date, "
    "upper(strftime(current_date, '%b%y')) AS period_tag FROM (" + RUN_MANIFEST_ROWS_SQL + ")"
)

# Query name -> reference SQL, for every query whose result the SQL states exactly.
REFERENCE_SQL = {
    "ingest_extracts": INGEST_EXTRACTS_SQL,
    "incremental_extract_ingest": INGEST_EXTRACTS_SQL,
    "extract_preview": EXTRACT_PREVIEW_SQL,
    "source_client_ids": SOURCE_CLIENT_IDS_SQL,
    "field_parse_failures": FIELD_PARSE_FAILURES_SQL,
    "extract_profile": EXTRACT_PROFILE_SQL,
    "code_domains": CODE_DOMAINS_SQL,
    "status_value_counts": STATUS_VALUE_COUNTS_SQL,
    "frequent_values": FREQUENT_VALUES_SQL,
    "key_metrics": KEY_METRICS_SQL,
    "empty_cohort_check": EMPTY_COHORT_CHECK_SQL,
    "account_features": ACCOUNT_FEATURES_SQL,
    "portfolio_kpis": PORTFOLIO_KPIS_SQL,
    "segment_kpis": SEGMENT_KPIS_SQL,
    "frequency_band_kpis": FREQUENCY_BAND_KPIS_SQL,
    "risk_flag_summary": RISK_FLAG_SUMMARY_SQL,
    "od_frequency_distribution": OD_FREQUENCY_DISTRIBUTION_SQL,
    "paid_vs_returned": PAID_VS_RETURNED_SQL,
    "frequent_user_rate": FREQUENT_USER_RATE_SQL,
    "account_status_summary": ACCOUNT_STATUS_SUMMARY_SQL,
    "account_type_summary": ACCOUNT_TYPE_SUMMARY_SQL,
    "account_type_deposit_profile": ACCOUNT_TYPE_DEPOSIT_PROFILE_SQL,
    "deposit_distribution_personal": DEPOSIT_DISTRIBUTION_PERSONAL_SQL,
    "deposit_distribution_business": DEPOSIT_DISTRIBUTION_BUSINESS_SQL,
    "nsf_volume_personal": NSF_VOLUME_PERSONAL_SQL,
    "nsf_volume_business": NSF_VOLUME_BUSINESS_SQL,
    "nsf_pay_personal": NSF_PAY_PERSONAL_SQL,
    "nsf_pay_business": NSF_PAY_BUSINESS_SQL,
    "nsf_behavior_personal": NSF_BEHAVIOR_PERSONAL_SQL,
    "nsf_behavior_business": NSF_BEHAVIOR_BUSINESS_SQL,
    "nsf_pay_by_cohort": NSF_PAY_BY_COHORT_SQL,
    "benchmark_nsf_pay_personal": BENCHMARK_NSF_PAY_PERSONAL_SQL,
    "od_status_personal": OD_STATUS_PERSONAL_SQL,
    "od_status_business": OD_STATUS_BUSINESS_SQL,
    "reg_e_distribution": REG_E_DISTRIBUTION_SQL,
    "reg_e_eligibility_personal": REG_E_ELIGIBILITY_PERSONAL_SQL,
    "reg_e_eligibility_business": REG_E_ELIGIBILITY_BUSINESS_SQL,
    "od_limit_personal": OD_LIMIT_PERSONAL_SQL,
    "od_limit_business": OD_LIMIT_BUSINESS_SQL,
    "reg_e_behavior": REG_E_BEHAVIOR_SQL,
    "reg_e_by_year": REG_E_BY_YEAR_SQL,
    "reg_e_year_flag_counts": REG_E_YEAR_FLAG_COUNTS_SQL,
    "opt_in_distribution": OPT_IN_DISTRIBUTION_SQL,
    "item_disposition": ITEM_DISPOSITION_SQL,
    "top_statuses": TOP_STATUSES_SQL,
    "share_gap": SHARE_GAP_SQL,
    "deposit_highlights": DEPOSIT_HIGHLIGHTS_SQL,
    "nsf_tail": NSF_TAIL_SQL,
    "nsf_concentration": NSF_CONCENTRATION_SQL,
    "zero_nsf_gap": ZERO_NSF_GAP_SQL,
    "pay_ratio_gap": PAY_RATIO_GAP_SQL,
    "behavior_contrast": BEHAVIOR_CONTRAST_SQL,
    "late_deliveries": LATE_DELIVERIES_SQL,
    "delivery_reload_summary": DELIVERY_RELOAD_SUMMARY_SQL,
    "client_nsf_pay_vs_benchmark": CLIENT_NSF_PAY_VS_BENCHMARK_SQL,
    "repeated_accounts": REPEATED_ACCOUNTS_SQL,
    "delivery_headers": DELIVERY_HEADERS_SQL,
    "delivery_validation": DELIVERY_VALIDATION_SQL,
    "report_display_text": REPORT_DISPLAY_TEXT_SQL,
    "run_manifest": RUN_MANIFEST_SQL,
}
