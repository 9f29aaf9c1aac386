"""Typed daily snapshots: bronze text -> one checked row per business key per day.

Every snapshot has the same plan: a range filter on the day column (pushed into the
Parquet scan), one projection of strict casts, then the newest row per key. The only
shuffle is the deduplication's, hashed on the business key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions import casts as C
from daybook.operators.dedup import date_range_filter, latest_per_key

DAY = "__data_as_of_date"
INGESTED = "__ingested_at"
TODAY = "2026-03-04"

# Closed code lists of the feeds (code -> label).
ACCOUNT_TYPES = {0: "Cash", 1: "COD", 2: "Margin-Long", 3: "Margin-Short", 4: "Client-Name", 9: "Prospect"}
PORTFOLIO_TYPES = {"M": "Managed", "S": "SMA", "F": "Fee-Based", "O": "Other"}
RECIPIENT_TYPES = {0: "Other", 1: "Individual", 2: "Joint", 3: "Corporate", 4: "Association/Trust",
                   5: "Government", 6: "Charity"}
EMPLOYEE_CODES = {"N": "Non-Professional", "Y": "Employee", "P": "Non-Employee Professional"}
NRT_CODES = {0: "Resident", 1: "Non-Resident", 2: "Non-Resident Exempt", 3: "Additional", 4: "Unknown"}
EFFECT_CODES = {"W": "Warning", "E": "Error"}


def _raw(name: str) -> Column:
    return F.col(f"`{name}`").cast("string")


def typed_snapshot(bronze: DataFrame, columns: Sequence[tuple[str, Column]], keys: Sequence[str],
                   start_ds: str | None = None, end_ds: str | None = None,
                   range_column: str = DAY, system: Sequence[str] = (INGESTED, DAY)) -> DataFrame:
    """Filter a day range, cast, and keep the newest row per key."""
    filtered = date_range_filter(bronze, range_column, start_ds, end_ds) if range_column in bronze.columns \
        else bronze
    order_cols = [F.col(c) for c in system]
    typed = filtered.select(*[expr.alias(name) for name, expr in columns], *order_cols,
                            F.col("__source_file").alias("__source_file"))
    deduped = latest_per_key(typed, keys)
    return deduped.drop("__source_file")


def clients_columns(today: str = TODAY) -> list[tuple[str, Column]]:
    code = C.integer("client_code")
    recipient = C.integer("recipient_type_code")
    nrt = C.integer("nrt_code")
    return [
        ("client_code", code),
        ("client_id", _raw("client_id")),
        ("status_code", _raw("status_code")),
        ("status", C.status("status_code")),
        ("ia_code", _raw("ia_code")),
        ("recipient_type_code", recipient),
        ("recipient_type", C.decode(recipient, RECIPIENT_TYPES, "recipient type code")),
        ("first_name", _raw("first_name")),
        ("last_name", _raw("last_name")),
        ("residence_code", _raw("residence_code")),
        ("employee_code", _raw("employee_code")),
        ("is_employee", C.decode(F.col("employee_code"), EMPLOYEE_CODES, "employee code")),
        ("monitor_code", _raw("monitor_code")),
        ("citizenship", _raw("citizenship")),
        ("is_us_person", C.boolean("is_us_person")),
        ("birth_date", C.date("birth_date", "%m/%d/%Y", today=today)),
        ("deceased_date", C.date("deceased_date", "%m/%d/%Y", today=today)),
        ("sin", _raw("sin")),
        ("ssn", _raw("ssn")),
        ("corporate_id_type", _raw("corporate_id_type")),
        ("corporate_id", _raw("corporate_id")),
        ("spouse_name", _raw("spouse_name")),
        ("spouse_sin", _raw("spouse_sin")),
        ("spouse_birth_date", C.date("spouse_birth_date", "%m/%d/%Y", today=today)),
        ("nrt_code", nrt),
        ("nrt", C.decode(nrt, NRT_CODES, "NRT code")),
        ("household_id", C.integer("household_id")),
        ("verification_id", _raw("verification_id")),
        ("consolidate", C.boolean("consolidate")),
        ("branch_code", _raw("branch_code")),
        ("open_date", C.date("open_date", today=today)),
        ("close_date", C.date("close_date", today=today)),
        ("is_dormant", C.boolean("is_dormant")),
    ]


def clients_snapshot(bronze: DataFrame, start_ds: str | None = None, end_ds: str | None = None,
                     today: str = TODAY) -> DataFrame:
    """One checked row per (client_code, day)."""
    return typed_snapshot(bronze, clients_columns(today), ["client_code", DAY], start_ds, end_ds)


def accounts_columns(today: str = TODAY) -> list[tuple[str, Column]]:
    type_code = C.integer(C.split_part("account_type", "-", 1))
    sub_type = F.col("sub_type")

    def d(name: str, fmt: str = "%m/%d/%y") -> Column:
        return C.date(name, fmt, today=today)

    return [
        ("account_number", C.account_number("account_number")),
        ("client_code", C.integer("client_code")),
        ("ia_code", _raw("ia_code")),
        ("short_name", _raw("short_name")),
        ("status", C.status("status")),
        ("account_type_code", type_code),
        ("account_type", C.decode(type_code, ACCOUNT_TYPES, "account type code")),
        ("sub_type_code", C.split_part(sub_type, "-", 1)),
        ("sub_type", F.when(sub_type.isNull(), F.lit("Cash")).otherwise(C.split_part(sub_type, "-", 2))),
        ("portfolio_type_code", _raw("portfolio_type_code")),
        ("portfolio_type", C.decode(F.col("portfolio_type_code"), PORTFOLIO_TYPES, "portfolio type code",
                                    null_label="Commission")),
        ("minimum_commission_check", C.boolean("minimum_commission_check")),
        ("commission_type_code", _raw("commission_type_code")),
        ("credit_interest_code", _raw("credit_interest_code")),
        ("debit_interest_code", _raw("debit_interest_code")),
        ("is_discretionary", C.boolean("is_discretionary")),
        ("option_approval_level_code", C.integer("option_approval_level_code", if_null=F.lit(0))),
        ("consolidation_level", C.integer("consolidation_level")),
        ("is_allowed_to_trade", C.boolean("is_allowed_to_trade")),
        ("class_code", _raw("class_code")),
        ("residence_code", C.split_part("residence_code", "-", 1)),
        ("residence", C.split_part("residence_code", "-", 2)),
        ("currency", C.currency_code("currency")),
        ("settlement_date_cash_balance", C.numeric("settlement_date_cash_balance", C.Sign("CR", positive=True))),
        ("trade_date_cash_balance", C.numeric("trade_date_cash_balance", C.Sign("CR", positive=True))),
        ("market_value_amount", C.numeric("market_value_amount", C.Sign("CR"))),
        ("equity_amount", C.numeric("equity_amount", C.Sign("CR", leading=True))),
        ("loan_value_amount", C.numeric("loan_value_amount", C.Sign("CR"))),
        ("buying_power_amount", C.numeric("buying_power_amount", C.Sign("CR"))),
        ("opened_date", d("opened_date")),
        ("closed_date", d("closed_date")),
        ("inception_date_override", d("inception_date_override", "%m/%d/%Y")),
        ("crm2_inception_date", d("crm2_inception_date")),
        ("last_activity_date", d("last_activity_date")),
        ("last_interest_date", d("last_interest_date")),
        ("last_roi_date", d("last_roi_date")),
        ("last_statement_date", d("last_statement_date")),
        ("last_seg_date", d("last_seg_date")),
        ("last_trade_date", d("last_trade_date")),
        ("use_spouses_birthdate", _raw("use_spouses_birthdate")),
        ("open_items", C.boolean("open_items")),
        ("closed_reason", _raw("closed_reason")),
        ("check_credit", C.boolean("check_credit")),
    ]


def accounts_snapshot(bronze: DataFrame, start_ds: str | None = None, end_ds: str | None = None,
                      today: str = TODAY) -> DataFrame:
    """One checked row per (account_number, day) with signed balances and decoded codes."""
    return typed_snapshot(bronze, accounts_columns(today), ["account_number", DAY], start_ds, end_ds)


ADDRESS_TEXT = ["unit_number", "unit_type", "civic_number", "street", "street_type", "direction", "city",
                "province", "postal_code", "country", "mail_mode", "mail_box", "mail_id", "mail_station",
                "station_name", "station_type"] + [f"line_{i}" for i in range(1, 9)]


def addresses_columns(today: str = TODAY) -> list[tuple[str, Column]]:
    return [
        ("client_code", C.integer("client_code")),
        ("sequence_number", C.integer("sequence_number")),
        ("account_number", C.account_number("account_number")),
        ("is_structured", C.boolean("is_structured")),
        ("is_civic", C.boolean("is_civic")),
    ] + [(name, _raw(name)) for name in ADDRESS_TEXT]


def addresses_snapshot(bronze: DataFrame, start_ds: str | None = None, end_ds: str | None = None,
                       today: str = TODAY) -> DataFrame:
    """One row per (client_code, account_number, sequence_number, day); NULL account = client level."""
    return typed_snapshot(bronze, addresses_columns(today), ["client_code", "account_number", "sequence_number", DAY],
                          start_ds, end_ds)


def associated_parties_columns(today: str = TODAY) -> list[tuple[str, Column]]:
    return [
        ("client_code", C.integer("client_code")),
        ("sequence_number", C.integer("sequence_number")),
        ("title", _raw("title")),
        ("address_number", C.integer("address_number")),
        ("first_name", _raw("first_name")),
        ("last_name", _raw("last_name")),
        ("citizenship", _raw("citizenship")),
        ("residence_code", _raw("residence_code")),
        ("recipient_code", _raw("recipient_code")),
        ("uci", _raw("uci")),
        ("uci_percentage", C.numeric("uci_percentage")),
        ("birth_date", C.date("birth_date", "%m/%d/%Y", today=today)),
        ("sin", _raw("sin")),
        ("ssn", _raw("ssn")),
        ("foreign_taxpayer_id", _raw("foreign_taxpayer_id")),
        ("us_taxpayer_id_type", _raw("us_taxpayer_id_type")),
        ("has_w9_on_file", C.boolean("w9_on_file")),
        ("w9_received_date", C.date("w9_date_received", today=today)),
        ("limitation_of_benefits", F.upper(F.trim(F.col("limitation_of_benefits")))),
        ("status", C.status("record_status")),
    ]


def associated_parties_snapshot(bronze: DataFrame, start_ds: str | None = None, end_ds: str | None = None,
                                today: str = TODAY) -> DataFrame:
    """One row per (client_code, sequence_number, day) of holders and signers."""
    return typed_snapshot(bronze, associated_parties_columns(today), ["client_code", "sequence_number", DAY], start_ds, end_ds)


def securities_columns(today: str = TODAY) -> list[tuple[str, Column]]:
    return [
        ("cusip", C.cusip("cusip")),
        ("market_code", _raw("market")),
        ("status_code", _raw("status")),
        ("security_class_code", _raw("security_class_code")),
        ("security_name", _raw("security_name")),
        ("isin", _raw("isin")),
        ("currency_code", C.currency_code("currency")),
        ("is_able_to_trade", C.boolean("is_able_to_trade")),
        ("call_put_indicator", _raw("call_put_indicator")),
        ("primary_symbol", _raw("primary_symbol")),
        ("underlying_cusip", C.cusip("underlying_cusip")),
        ("underlying_symbol", _raw("underlying_symbol")),
        ("strike_price", C.numeric("strike_price")),
        ("expiry_date", C.date("expiry_date", "%m/%d/%Y", prefer_past=False, today=today)),
        ("incorporation_country_code", _raw("incorporation_country_code")),
        ("is_us_eci", C.boolean("is_us_eci")),
        ("price_factor", C.numeric("price_factor")),
        ("ask_price", C.numeric("ask_price")),
        ("bid_price", C.numeric("bid_price")),
        ("last_trade_price", C.numeric("last_trade_price")),
        ("is_cds_eligible", C.boolean("is_cds_eligible")),
        ("is_convertible", C.boolean("is_convertible")),
        ("price_status_code", _raw("price_status_code")),
        ("price_source", _raw("price_source")),
        ("loan_value_long_1", C.numeric("loan_value_long_1")),
        ("loan_value_long_2", C.numeric("loan_value_long_2")),
        ("loan_value_long_3", C.numeric("loan_value_long_3")),
        ("loan_value_short_1", C.numeric("loan_value_short_1")),
        ("loan_value_short_2", C.numeric("loan_value_short_2")),
        ("loan_value_short_3", C.numeric("loan_value_short_3")),
        ("has_manual_price", C.boolean("has_manual_price")),
        ("has_reduced_margin", C.boolean("has_reduced_margin")),
        ("trades_options", C.boolean("trades_options")),
        ("comment", _raw("comment")),
    ]


def securities_snapshot(bronze: DataFrame, start_ds: str | None = None, end_ds: str | None = None,
                        today: str = TODAY) -> DataFrame:
    """One row per (cusip, day) of the security master."""
    return typed_snapshot(bronze, securities_columns(today), ["cusip", DAY], start_ds, end_ds)


POSITION_QUANTITIES = ["current_quantity", "safekeeping_quantity", "segregated_quantity", "pending_quantity",
                       "client_name_quantity", "memo_quantity"]


def positions_columns(today: str = TODAY) -> list[tuple[str, Column]]:
    return [
        ("account_number", C.account_number("account_number")),
        ("cusip", C.cusip("cusip")),
    ] + [(q, C.numeric(q, C.Sign("-"))) for q in POSITION_QUANTITIES] + [
        ("cost", C.numeric("cost", C.Sign("CR", positive=True))),
    ]


def positions_snapshot(bronze: DataFrame, start_ds: str | None = None, end_ds: str | None = None,
                       today: str = TODAY) -> DataFrame:
    """One row per (account_number, cusip, day) with signed quantities and cost."""
    return typed_snapshot(bronze, positions_columns(today), ["account_number", "cusip", DAY], start_ds, end_ds)


def trades_columns(today: str = TODAY) -> list[tuple[str, Column]]:
    return [
        ("trade_number", C.integer("trade_number")),
        ("account_number", C.account_number("account_number")),
        ("other_side_account_number", C.account_number("other_side_account_number")),
        ("cusip", C.cusip("cusip")),
        ("process_date", C.date("process_date", today=today)),
        ("quantity", C.numeric("quantity")),
    ]


def trades_snapshot(bronze: DataFrame, start_ds: str | None = None, end_ds: str | None = None,
                    today: str = TODAY) -> DataFrame:
    """One row per (trade_number, process_date); the range applies to the parsed process date."""
    typed = bronze.select(*[e.alias(n) for n, e in trades_columns(today)], INGESTED, DAY, "__source_file")
    typed = date_range_filter(typed, "process_date", start_ds, end_ds)
    return latest_per_key(typed, ["trade_number", "process_date"]).drop("__source_file")


TRANSACTION_KEY = ["process_date", "account_number", "journal_reference_number", "cusip", "sequencer",
                   "time_sequencer"]


def transactions_columns(today: str = TODAY) -> list[tuple[str, Column]]:
    return [
        ("cusip", C.cusip("cusip")),
        ("account_number", C.account_number("account_number")),
        ("process_date", C.date("process_date", today=today)),
        ("sequencer", C.integer("sequencer")),
        ("time_sequencer", C.integer("time_sequencer")),
        ("currency", C.currency_code("currency")),
        ("cash_amount", C.numeric("cash_amount", C.Sign("CR", positive=True))),
        ("exchange_rate", C.numeric("exchange_rate")),
        ("ia_code", _raw("ia_code")),
        ("description", _raw("description")),
        ("journal_reference_number", _raw("journal_reference_number")),
        ("quantity", C.numeric("quantity", C.Sign("-", positive=True))),
        ("settlement_date", C.date("settlement_date", prefer_past=False, today=today)),
        ("trade_date", C.date("trade_date", prefer_past=False, today=today)),
        ("is_cancelled", C.boolean("transaction_cancelled")),
        ("cost", C.numeric("cost", C.Sign("-", leading=True))),
        ("transaction_code", C.split_part("transaction_code", "-", 1)),
        ("transaction_code_label", C.split_part("transaction_code", "-", 2)),
    ]


def transactions_typed(bronze: DataFrame, start_ds: str | None = None, end_ds: str | None = None,
                       today: str = TODAY) -> DataFrame:
    """Typed transaction rows of the as-of days in range, before deduplication."""
    filtered = date_range_filter(bronze, DAY, start_ds, end_ds)
    return filtered.select(*[e.alias(n) for n, e in transactions_columns(today)], INGESTED, DAY,
                           "__source_file")


def transactions_snapshot(bronze: DataFrame, start_ds: str | None = None, end_ds: str | None = None,
                          today: str = TODAY) -> DataFrame:
    """One row per movement: read by as-of day, keyed (and stored) by process date."""
    return latest_per_key(transactions_typed(bronze, start_ds, end_ds, today), TRANSACTION_KEY) \
        .drop("__source_file")


# The columns that each bronze table is typed into.
TYPED_COLUMNS = {
    "bronze_clients": clients_columns, "bronze_accounts": accounts_columns, "bronze_addresses": addresses_columns,
    "bronze_parties": associated_parties_columns, "bronze_securities": securities_columns,
    "bronze_positions": positions_columns, "bronze_trades": trades_columns, "bronze_transactions": transactions_columns,
}


def unread_cells(table: str, today: str = TODAY) -> Column:
    """Why a row of a bronze table would stop its snapshot: a message for each cell that does not cast."""
    return C.failures(lambda: TYPED_COLUMNS[table](today))


def late_transactions(snapshot: DataFrame, start_ds: str, end_ds: str) -> DataFrame:
    """Rows a range rebuild reads whose process date lies outside the range (or is NULL)."""
    pd = F.col("process_date")
    outside = pd.isNull() | (pd < F.lit(start_ds).cast("date")) | (pd > F.lit(end_ds).cast("date"))
    return snapshot.filter(outside).select(
        "process_date", "account_number", "journal_reference_number", "cusip", "sequencer", "time_sequencer",
        DAY, F.datediff(F.col(DAY), pd).cast("int").alias("lag_days"))
