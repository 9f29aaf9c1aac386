"""Reference SQL (DuckDB dialect) for the bronze-fed snapshots and their SCD2 histories.

Used to test the Spark jobs.

The helpers write one cast each as SQL text; each constant is a complete query over the
bronze tables registered as views under their names, over all days, with today 2026-03-04.
"""

_TODAY = "DATE '2026-03-04'"


def _trim(c: str) -> str:
    return f"trim({c}, ' ' || chr(160))"


def _clean(c: str) -> str:
    return _trim(f"replace({c}, ',', '')")


def _account(c: str) -> str:
    return "nullif(upper(" + _trim(f"replace({c}, '-', '')") + "), '')"


def _cusip(c: str) -> str:
    return f"upper({_trim(c)})"


def _int(c: str) -> str:
    return f"CAST({_clean(c)} AS INTEGER)"


def _num(c: str, marker: str | None = None, kind: str | None = None) -> str:
    t = _clean(c)
    plain = f"CAST({t} AS DECIMAL(18,3))"
    if marker is None:
        return plain
    n = len(marker)
    if kind == "positive_suffix":
        return (f"CASE WHEN {t} LIKE '%{marker}' THEN CAST(substr({t}, 1, length({t}) - {n}) AS DECIMAL(18,3)) "
                f"ELSE -{plain} END")
    if kind == "negative_suffix":
        return (f"CASE WHEN {t} LIKE '%{marker}' THEN -CAST(substr({t}, 1, length({t}) - {n}) AS DECIMAL(18,3)) "
                f"ELSE {plain} END")
    if kind == "negative_prefix":
        return f"CASE WHEN {t} LIKE '{marker}%' THEN -CAST(substr({t}, {n + 1}) AS DECIMAL(18,3)) ELSE {plain} END"
    raise ValueError(kind)


def _date(c: str, fmt: str = "%m/%d/%y", prefer_past: bool = True) -> str:
    d = f"CAST(strptime({_trim(c)}, '{fmt}') AS DATE)"
    if not prefer_past:
        return d
    return f"CASE WHEN {d} > {_TODAY} + INTERVAL 5 YEAR THEN CAST({d} - INTERVAL 100 YEAR AS DATE) ELSE {d} END"


def _bool(c: str) -> str:
    u = f"upper({_trim(c)})"
    return (f"CASE WHEN {u} IN ('T', 'TRUE', 'Y', 'YES') THEN TRUE WHEN {u} IN ('F', 'FALSE', 'N', 'NO') THEN FALSE "
            f"WHEN {c} IS NOT NULL THEN error('bad flag ' || {c}) END")


def _lookup(expr: str, mapping: dict, null_label: str | None = None, raw: str | None = None) -> str:
    raw = raw or expr
    cases = " ".join(f"WHEN {k!r} THEN '{v}'" if isinstance(k, str) else f"WHEN {k} THEN '{v}'"
                     for k, v in mapping.items())
    on_null = f"'{null_label}'" if null_label else "NULL"
    return (f"CASE WHEN {raw} IS NULL THEN {on_null} ELSE CASE {expr} {cases} "
            f"ELSE error('unexpected code ' || CAST({raw} AS VARCHAR)) END END")


def _status(c: str) -> str:
    return _lookup(f"upper({_trim(c)})", {"A": "ACTIVE", "C": "CLOSED", "P": "PROSPECTIVE", "D": "DELETED"}, raw=c)


def _currency(c: str) -> str:
    return _lookup(f"upper({_trim(c)})", {"C": "CAD", "U": "USD", "E": "EUR", "A": "AUD", "Y": "JPY",
                                          "F": "UNKNOWN", "D": "UNKNOWN"}, raw=c)


def _part(c: str, i: int) -> str:
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN strpos({c}, '-') = 0 THEN error('no delimiter in ' || {c}) "
            f"ELSE {_trim(f'split_part({c}, {chr(39)}-{chr(39)}, {i})')} END")


def _snapshot(table: str, columns: list[tuple[str, str]], keys: list[str], where: str = "") -> str:
    select = ",\n       ".join(f"{expr} AS {name}" for name, expr in columns)
    part = ", ".join(keys)
    return (f"WITH typed AS (\nSELECT {select},\n       __ingested_at, __data_as_of_date, __source_file\n"
            f"FROM {table}\n)\nSELECT * EXCLUDE (__source_file) FROM typed {where}\n"
            f"QUALIFY row_number() OVER (PARTITION BY {part} ORDER BY __ingested_at DESC, __source_file DESC) = 1")


_CLIENT_COLUMNS = [
    ("client_code", _int("client_code")), ("client_id", "client_id"), ("status_code", "status_code"),
    ("status", _status("status_code")), ("ia_code", "ia_code"),
    ("recipient_type_code", _int("recipient_type_code")),
    ("recipient_type", _lookup(_int("recipient_type_code"), {0: "Other", 1: "Individual", 2: "Joint", 3: "Corporate",
                                                            4: "Association/Trust", 5: "Government", 6: "Charity"},
                               raw="recipient_type_code")),
    ("first_name", "first_name"), ("last_name", "last_name"), ("residence_code", "residence_code"),
    ("employee_code", "employee_code"),
    ("is_employee", _lookup("employee_code", {"N": "Non-Professional", "Y": "Employee",
                                              "P": "Non-Employee Professional"})),
    ("monitor_code", "monitor_code"), ("citizenship", "citizenship"), ("is_us_person", _bool("is_us_person")),
    ("birth_date", _date("birth_date", "%m/%d/%Y")), ("deceased_date", _date("deceased_date", "%m/%d/%Y")),
    ("sin", "sin"), ("ssn", "ssn"), ("corporate_id_type", "corporate_id_type"), ("corporate_id", "corporate_id"),
    ("spouse_name", "spouse_name"), ("spouse_sin", "spouse_sin"),
    ("spouse_birth_date", _date("spouse_birth_date", "%m/%d/%Y")),
    ("nrt_code", _int("nrt_code")),
    ("nrt", _lookup(_int("nrt_code"), {0: "Resident", 1: "Non-Resident", 2: "Non-Resident Exempt", 3: "Additional",
                                       4: "Unknown"}, raw="nrt_code")),
    ("household_id", _int("household_id")), ("verification_id", "verification_id"),
    ("consolidate", _bool("consolidate")), ("branch_code", "branch_code"),
    ("open_date", _date("open_date")), ("close_date", _date("close_date")), ("is_dormant", _bool("is_dormant")),
]
CLIENTS_SNAPSHOT_SQL = _snapshot("bronze_clients", _CLIENT_COLUMNS, ["client_code", "__data_as_of_date"])

_ACCOUNT_DATES = ["opened_date", "closed_date", "inception_date_override", "crm2_inception_date", "last_activity_date",
                  "last_interest_date", "last_roi_date", "last_statement_date", "last_seg_date", "last_trade_date"]

_ACCOUNT_COLUMNS = [
    ("account_number", _account("account_number")), ("client_code", _int("client_code")), ("ia_code", "ia_code"),
    ("short_name", "short_name"), ("status", _status("status")),
    ("account_type_code", _int(_part("account_type", 1))),
    ("account_type", _lookup(_int(_part("account_type", 1)), {0: "Cash", 1: "COD", 2: "Margin-Long",
                                                              3: "Margin-Short", 4: "Client-Name", 9: "Prospect"},
                             raw="account_type")),
    ("sub_type_code", _part("sub_type", 1)),
    ("sub_type", f"CASE WHEN sub_type IS NULL THEN 'Cash' ELSE {_part('sub_type', 2)} END"),
    ("portfolio_type_code", "portfolio_type_code"),
    ("portfolio_type", _lookup("portfolio_type_code", {"M": "Managed", "S": "SMA", "F": "Fee-Based", "O": "Other"},
                               null_label="Commission")),
    ("minimum_commission_check", _bool("minimum_commission_check")),
    ("commission_type_code", "commission_type_code"), ("credit_interest_code", "credit_interest_code"),
    ("debit_interest_code", "debit_interest_code"), ("is_discretionary", _bool("is_discretionary")),
    ("option_approval_level_code", f"coalesce({_int('option_approval_level_code')}, 0)"),
    ("consolidation_level", _int("consolidation_level")), ("is_allowed_to_trade", _bool("is_allowed_to_trade")),
    ("class_code", "class_code"), ("residence_code", _part("residence_code", 1)),
    ("residence", _part("residence_code", 2)), ("currency", _currency("currency")),
    ("settlement_date_cash_balance", _num("settlement_date_cash_balance", "CR", "positive_suffix")),
    ("trade_date_cash_balance", _num("trade_date_cash_balance", "CR", "positive_suffix")),
    ("market_value_amount", _num("market_value_amount", "CR", "negative_suffix")),
    ("equity_amount", _num("equity_amount", "CR", "negative_prefix")),
    ("loan_value_amount", _num("loan_value_amount", "CR", "negative_suffix")),
    ("buying_power_amount", _num("buying_power_amount", "CR", "negative_suffix")),
] + [(d, _date(d, "%m/%d/%Y" if d == "inception_date_override" else "%m/%d/%y")) for d in _ACCOUNT_DATES] + [
    ("use_spouses_birthdate", "use_spouses_birthdate"), ("open_items", _bool("open_items")),
    ("closed_reason", "closed_reason"), ("check_credit", _bool("check_credit")),
]
ACCOUNTS_SNAPSHOT_SQL = _snapshot("bronze_accounts", _ACCOUNT_COLUMNS, ["account_number", "__data_as_of_date"])

_ADDRESS_TEXT = ["unit_number", "unit_type", "civic_number", "street", "street_type", "direction", "city", "province",
                 "postal_code", "country", "mail_mode", "mail_box", "mail_id", "mail_station", "station_name",
                 "station_type"] + [f"line_{i}" for i in range(1, 9)]

ADDRESSES_SNAPSHOT_SQL = _snapshot("bronze_addresses", [
    ("client_code", _int("client_code")), ("sequence_number", _int("sequence_number")),
    ("account_number", _account("account_number")), ("is_structured", _bool("is_structured")),
    ("is_civic", _bool("is_civic")),
] + [(c, c) for c in _ADDRESS_TEXT], ["client_code", "account_number", "sequence_number", "__data_as_of_date"])

ASSOCIATED_PARTIES_SNAPSHOT_SQL = _snapshot("bronze_parties", [
    ("client_code", _int("client_code")), ("sequence_number", _int("sequence_number")), ("title", "title"),
    ("address_number", _int("address_number")), ("first_name", "first_name"), ("last_name", "last_name"),
    ("citizenship", "citizenship"), ("residence_code", "residence_code"), ("recipient_code", "recipient_code"),
    ("uci", "uci"), ("uci_percentage", _num("uci_percentage")), ("birth_date", _date("birth_date", "%m/%d/%Y")),
    ("sin", "sin"), ("ssn", "ssn"), ("foreign_taxpayer_id", "foreign_taxpayer_id"),
    ("us_taxpayer_id_type", "us_taxpayer_id_type"), ("has_w9_on_file", _bool("w9_on_file")),
    ("w9_received_date", _date("w9_date_received")), ("limitation_of_benefits", "upper(trim(limitation_of_benefits))"),
    ("status", _status("record_status")),
], ["client_code", "sequence_number", "__data_as_of_date"])

_SECURITY_AMOUNTS = ["strike_price", "price_factor", "ask_price", "bid_price", "last_trade_price"]

SECURITIES_SNAPSHOT_SQL = _snapshot("bronze_securities", [
    ("cusip", _cusip("cusip")), ("market_code", "market"), ("status_code", "status"),
    ("security_class_code", "security_class_code"), ("security_name", "security_name"), ("isin", "isin"),
    ("currency_code", _currency("currency")), ("is_able_to_trade", _bool("is_able_to_trade")),
    ("call_put_indicator", "call_put_indicator"), ("primary_symbol", "primary_symbol"),
    ("underlying_cusip", _cusip("underlying_cusip")), ("underlying_symbol", "underlying_symbol"),
    ("strike_price", _num("strike_price")), ("expiry_date", _date("expiry_date", "%m/%d/%Y", prefer_past=False)),
    ("incorporation_country_code", "incorporation_country_code"), ("is_us_eci", _bool("is_us_eci")),
    ("price_factor", _num("price_factor")), ("ask_price", _num("ask_price")), ("bid_price", _num("bid_price")),
    ("last_trade_price", _num("last_trade_price")), ("is_cds_eligible", _bool("is_cds_eligible")),
    ("is_convertible", _bool("is_convertible")), ("price_status_code", "price_status_code"),
    ("price_source", "price_source"),
] + [(f"loan_value_{side}_{i}", _num(f"loan_value_{side}_{i}")) for side in ("long", "short") for i in (1, 2, 3)] + [
    ("has_manual_price", _bool("has_manual_price")), ("has_reduced_margin", _bool("has_reduced_margin")),
    ("trades_options", _bool("trades_options")), ("comment", "comment"),
], ["cusip", "__data_as_of_date"])

_QUANTITIES = ["current_quantity", "safekeeping_quantity", "segregated_quantity", "pending_quantity",
               "client_name_quantity", "memo_quantity"]

POSITIONS_SNAPSHOT_SQL = _snapshot("bronze_positions", [
    ("account_number", _account("account_number")), ("cusip", _cusip("cusip")),
] + [(q, _num(q, "-", "negative_suffix")) for q in _QUANTITIES] + [
    ("cost", _num("cost", "CR", "positive_suffix")),
], ["account_number", "cusip", "__data_as_of_date"])

TRADES_SNAPSHOT_SQL = _snapshot("bronze_trades", [
    ("trade_number", _int("trade_number")), ("account_number", _account("account_number")),
    ("other_side_account_number", _account("other_side_account_number")), ("cusip", _cusip("cusip")),
    ("process_date", _date("process_date")), ("quantity", _num("quantity")),
], ["trade_number", "process_date"])


def _history(snapshot_sql: str, key: str, columns: list[str]) -> str:
    """Type 2 history over a snapshot query: versions of unchanged hash on consecutive snapshot dates."""
    hashed = ", ".join(f"coalesce(CAST({c} AS VARCHAR), chr(9216))" for c in columns)
    listed = ", ".join(f"f.{c}" for c in columns)
    return f"""WITH snap AS (
{snapshot_sql}
),
hashed AS (SELECT *, md5(concat_ws('|', {hashed})) AS scd_hash FROM snap WHERE __data_as_of_date IS NOT NULL),
dates AS (
    SELECT d, row_number() OVER (ORDER BY d) AS n, lead(d) OVER (ORDER BY d) AS next_d
    FROM (SELECT DISTINCT __data_as_of_date AS d FROM hashed)
),
numbered AS (SELECT h.*, t.n FROM hashed h JOIN dates t ON h.__data_as_of_date = t.d),
flagged AS (
    SELECT *, CASE WHEN lag(n) OVER w IS NULL OR lag(n) OVER w <> n - 1 OR lag(scd_hash) OVER w <> scd_hash
                   THEN 1 ELSE 0 END AS starts
    FROM numbered WINDOW w AS (PARTITION BY {key} ORDER BY n)
),
versioned AS (
    SELECT *, sum(starts) OVER (PARTITION BY {key} ORDER BY n ROWS UNBOUNDED PRECEDING) AS v FROM flagged
),
firsts AS (SELECT * FROM versioned QUALIFY row_number() OVER (PARTITION BY {key}, v ORDER BY n) = 1),
lasts AS (SELECT {key}, v, max(n) AS last_n FROM versioned GROUP BY {key}, v)
SELECT {listed}, f.scd_hash, f.__data_as_of_date AS valid_from, t.next_d AS valid_to
FROM firsts f
JOIN lasts l ON f.{key} IS NOT DISTINCT FROM l.{key} AND f.v = l.v
JOIN dates t ON t.n = l.last_n"""


def _names(snapshot_sql_columns: list[tuple[str, str]]) -> list[str]:
    return [name for name, _ in snapshot_sql_columns]


ACCOUNT_HISTORY_SCD2_SQL = _history(ACCOUNTS_SNAPSHOT_SQL, "account_number", _names(_ACCOUNT_COLUMNS))
CLIENT_HISTORY_SCD2_SQL = _history(CLIENTS_SNAPSHOT_SQL, "client_code", _names(_CLIENT_COLUMNS))

QUALITY_SCOPE_SQL = f"""WITH accounts AS (
{ACCOUNTS_SNAPSHOT_SQL}
),
clients AS (
{CLIENTS_SNAPSHOT_SQL}
),
latest AS (SELECT max(__data_as_of_date) AS d FROM accounts),
scoped AS (
    SELECT a.* FROM accounts a JOIN latest l ON a.__data_as_of_date = l.d
    WHERE a.account_number LIKE '0%' AND a.account_number NOT LIKE '091%' AND a.account_number NOT LIKE '093%'
      AND a.status = 'ACTIVE' AND a.account_type IS NOT NULL AND a.account_type <> 'COD'
)
SELECT s.account_number, s.client_code, substr(s.account_number, 1, 3) AS account_number_prefix,
       right(s.account_number, 1) AS account_number_suffix,
       s.portfolio_type = 'Managed' AS is_managed, s.portfolio_type = 'SMA' AS is_sma,
       s.portfolio_type = 'Fee-Based' AS is_fee_based, s.portfolio_type = 'Commission' AS is_commission,
       s.sub_type_code IS NOT NULL AS is_registered,
       EXISTS (SELECT 1 FROM clients c JOIN latest l ON c.__data_as_of_date = l.d
               WHERE c.client_code = s.client_code) AS has_client
FROM scoped s"""


_AFFECTED = ("(SELECT * FROM bronze_accounts WHERE __data_as_of_date IN (SELECT __data_as_of_date FROM bronze_accounts "
             "GROUP BY 1 HAVING count(DISTINCT (__source_file, __ingested_at)) > 1))")

LATE_REDELIVERY_REFRESH_SQL = f"""WITH refreshed AS (
{_snapshot(_AFFECTED, _ACCOUNT_COLUMNS, ["account_number", "__data_as_of_date"])}
)
SELECT account_number, __data_as_of_date, client_code, status, settlement_date_cash_balance, __ingested_at
FROM refreshed"""
