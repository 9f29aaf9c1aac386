"""The sixteen delivered feeds: file-name pattern, columns and the header texts that map to them.

Each column lists the header spellings the loader accepts for it (any one may appear) and,
for the lenient typed views, its caster. Every listed column is required in a file.
Header texts are exact: case, inner spaces and trailing no-break spaces (\\u00a0) matter.
"""

from __future__ import annotations

import fnmatch
import hashlib
import json
from dataclasses import dataclass, field


@dataclass(frozen=True)
class FeedSpec:
    name: str
    glob: str
    columns: tuple[tuple[str, tuple[str, ...], str | None], ...]
    encoding: str = "ISO-8859-1"
    delimiter: str = "\t"
    quote: str = '"'
    partition_by: tuple[str, ...] = field(default=("__data_as_of_date",))

    @property
    def column_names(self) -> list[str]:
        return [c for c, _, _ in self.columns]

    @property
    def aliases(self) -> list[tuple[str, str]]:
        """(header text, column name) pairs in spec order."""
        return [(h, c) for c, headers, _ in self.columns for h in headers]

    @property
    def name_regex(self) -> str:
        """Java regex equivalent of the shell-style, case-sensitive file-name pattern."""
        return glob_to_regex(self.glob)

    def spec_hash(self) -> str:
        """MD5 of the spec's settings as sorted JSON: a changed spec makes files new again."""
        payload = {"name": self.name, "glob": self.glob, "columns": [list(c[:2]) + [c[2]] for c in self.columns],
                   "encoding": self.encoding, "delimiter": self.delimiter, "quote": self.quote}
        return hashlib.md5(json.dumps(payload, sort_keys=True).encode("utf-8")).hexdigest()


def glob_to_regex(pattern: str) -> str:
    """Translate a shell glob (``*``, ``?``, ``[...]``) to an anchored regex."""
    translated = fnmatch.translate(pattern)
    return "^" + translated[4:-3] + "$" if translated.startswith("(?s:") else translated


def _feed(name: str, glob: str, *columns: tuple) -> FeedSpec:
    return FeedSpec(name, glob, tuple((c[0], tuple(c[1]), c[2] if len(c) > 2 else None) for c in columns))


# name, file-name glob, then (column, [accepted headers], caster) in delivery order.
FEEDS: dict[str, FeedSpec] = {spec.name: spec for spec in [
    _feed("accounts", "DD_account_table_*.txt",
          ("account_number", ["Account Number"]),
          ("client_code", ["Client Code"]),
          ("ia_code", ["IA (Account)"]),
          ("sub_type", ["Account Sub Type"]),
          ("residence_code", ["Residence (Account)"]),
          ("status", ["Status (Account)"]),
          ("short_name", ["Short Name (Account)"]),
          ("is_allowed_to_trade", ["Trades OK"]),
          ("opened_date", ["Open Date (Account)"]),
          ("closed_date", ["Close Date (Account)"]),
          ("closed_reason", ["Reason"]),
          ("last_activity_date", ["Last Activity Date"]),
          ("last_trade_date", ["Last Trade Date"]),
          ("account_type", ["Account Type"]),
          ("portfolio_type_code", ["Portfolio Type"]),
          ("class_code", ["Class (Account)"]),
          ("minimum_commission_check", ["Minimum Commission?"]),
          ("commission_type_code", ["Type of Commission"]),
          ("credit_interest_code", ["Credit Int"]),
          ("debit_interest_code", ["Debit Int"]),
          ("is_discretionary", ["Discretionary"]),
          ("open_items", ["Open Item"]),
          ("option_approval_level_code", ["Option Approval"]),
          ("consolidation_level", ["Consolidation Level"]),
          ("currency", ["Funds (Account)"]),
          ("market_value_amount", ["Market Value (Account)"]),
          ("equity_amount", ["Equity/RTS (Account)"]),
          ("loan_value_amount", ["Loan Value (Account)"]),
          ("buying_power_amount", ["Buy Pwr/RTM (Account)"]),
          ("settlement_date_cash_balance", ["S/D Balance (Account)"]),
          ("trade_date_cash_balance", ["T/D Balance (Account)"]),
          ("crm2_inception_date", ["CRM2 Inception Date"]),
          ("crm2_eligibility_flag", ["CRM2 Eligibility Flag"]),
          ("inception_date_override", ["Inception Date Override"]),
          ("use_spouses_birthdate", ["RRIF Birthdate"]),
          ("last_interest_date", ["last Interest"]),
          ("last_roi_date", ["Last ROI Date"]),
          ("last_statement_date", ["Last Statement"]),
          ("last_seg_date", ["Last Seg Dt"]),
          ("check_credit", ["Check Credit"]),
          ),
    _feed("accounts_fee_data", "DD_fee_account_table_*.txt",
          ("account_number", ["Account Number", "Account"]),
          ("fee_account_number", ["Fee Account"]),
          ("group_id", ["Group ID"], "integer"),
          ("ia_percentage", ["IA %"]),
          ("date_joined", ["Joined"], "date, prefer_past"),
          ("date_left", ["Left"], "date, prefer_past"),
          ("mm_fund", ["MM Fund"]),
          ("payment_type", ["Payment Type"]),
          ("schedule_type", ["Sched Type"]),
          ("sell_security", ["Sell Security"]),
          ("is_active", ["Status"], "boolean, true_values=A"),
          ),
    _feed("addresses", "DD_address_table_*.txt",
          ("client_code", ["Client Code"], "integer"),
          ("account_number", ["Account"]),
          ("sequence_number", ["Address Number"], "integer"),
          ("is_structured", ["Structured Address?"], "boolean, true_values=YES"),
          ("is_civic", ["Civic Address?"], "boolean, true_values=YES"),
          ("send_statement", ["Send Statement"], "boolean, true_values=YES"),
          ("statement_copies", ["Statement Copies"], "integer"),
          ("confirm_copies", ["Confirm Copies"], "integer"),
          ("internal_confirm_copies", ["Int Confirm Copies"], "integer"),
          ("hold_statement", ["Hold Statement"], "boolean, true_values=YES"),
          ("electronic_confirm_flag", ["E-Confirm"]),
          ("electronic_statement_flag", ["E-Stmt"]),
          ("electronic_performance_flag", ["E-Perf\u00a0"]),
          ("line_1", ["Addr Line 1"]),
          ("line_2", ["Addr Line 2"]),
          ("line_3", ["Addr Line 3"]),
          ("line_4", ["Addr Line 4"]),
          ("line_5", ["Addr Line 5"]),
          ("line_6", ["Addr Line 6"]),
          ("line_7", ["Addr Line 7"]),
          ("line_8", ["Addr Line 8"]),
          ("unit_number", ["Unit Number"]),
          ("unit_type", ["Unit Type"]),
          ("civic_number", ["Civic Number"]),
          ("street", ["Street"]),
          ("street_type", ["Street Type"]),
          ("direction", ["Direction"]),
          ("city", ["City"]),
          ("province", ["Province/State"]),
          ("postal_code", ["Postal Code/ZIP"]),
          ("country", ["Country"]),
          ("station_name", ["Station Name"]),
          ("station_type", ["Station Type"]),
          ("mail_mode", ["Mail Mode"]),
          ("mail_box", ["Mail Box/Bag"]),
          ("mail_station", ["Mail Station"]),
          ("mail_id", ["Mail Id"]),
          ("cell_phone", ["Cell Phone"]),
          ("home_phone", ["Home Phone"]),
          ("work_phone", ["Work Phone"]),
          ("other_phone_1", ["Other Phone"]),
          ("other_phone_2", ["Other Phone.1"]),
          ("other_phone_3", ["Other Phone.2"]),
          ("other_phone_4", ["Other Phone.3"]),
          ("fax", ["Fax Phone"]),
          ("email_address_1", ["Email"]),
          ("email_address_2", ["E-mail 2"]),
          ("email_address_3", ["E-mail 3"]),
          ("email_address_4", ["E-mail 4"]),
          ("email_confirms", ["Email Confirm"], "boolean, true_values=YES"),
          ("non_delivery_info_1", ["Non-dev. Info"]),
          ("non_delivery_info_2", ["Non-dev. Info 2"]),
          ),
    _feed("associated_parties", "DD_assoc_party_table_*.txt",
          ("client_code", ["Client Code", "Client"], "integer"),
          ("sequence_number", ["Individual Seq Number"], "integer"),
          ("title", ["Title"]),
          ("record_status", ["Status"]),
          ("uci", ["CDIC Unique Client Identifier"]),
          ("address_number", ["Address Number"], "integer"),
          ("first_name", ["Client's first name"]),
          ("last_name", ["Client Surname"]),
          ("birth_date", ["Birth Date"], "date, prefer_past"),
          ("date_deleted", ["Date Deleted"], "date, prefer_past"),
          ("residence_code", ["Residence Code"]),
          ("citizenship", ["Citizenship"]),
          ("country_of_birth", ["Country of Birth"]),
          ("sin", ["SIN"]),
          ("ssn", ["SSN"]),
          ("us_taxpayer_id_type", ["US Taxpayer ID Type"]),
          ("foreign_taxpayer_id", ["Foreign Taxpayer ID"]),
          ("lei", ["LEI/CICI"]),
          ("registration_number", ["Registration Number"]),
          ("incorporation_number", ["Incorporation Number"]),
          ("identification_received", ["Ident Received?"], "boolean, true_values=yes"),
          ("verification_id", ["Verification ID"]),
          ("uci_percentage", ["UCI Percentage"], "decimal"),
          ("recipient_code", ["1042 Recipient Code"], "integer"),
          ("employer_name", ["Emp Name"]),
          ("employer_address", ["Emp Addr"]),
          ("employer_type", ["Emp Type"]),
          ("occupation", ["Occupation"]),
          ("employment_years", ["Employer Years"]),
          ("marital_status", ["Marital Stat"]),
          ("number_of_dependents", ["No Dependents"], "integer"),
          ("net_worth", ["Est Net Worth"], "decimal"),
          ("fixed_assets", ["Fixed Assets"], "decimal"),
          ("liquid_assets", ["Liquid Assets"], "decimal"),
          ("income", ["Est Earnings"], "decimal"),
          ("investment_knowledge", ["Invest Knowledge"]),
          ("sex", ["Sex"]),
          ("fifty_percent_us_person", ["50%+ US Person"], "boolean, true_values=YES"),
          ("is_snowbird", ["Snowbird"], "boolean, true_values=YES"),
          ("transfer_funds_to_us", ["Transfer funds to US"], "boolean, true_values=YES"),
          ("backup_withholding", ["Backup Withholding?"], "boolean"),
          ("w9_date_received", ["W-9 Date Received"], "date, prefer_past"),
          ("w8_ben_date_received", ["W8-BEN Date Received"], "date, prefer_past"),
          ("w8_imy_on_file", ["W8-IMY On File?"], "boolean"),
          ("w8_imy_identification_type_received", ["W8-IMY Ident Received"]),
          ("w8_imy_date_received", ["W8-IMY Date Received"], "date, prefer_past"),
          ("w9_on_file", ["W-9 On File?"], "boolean"),
          ("w8_ben_required", ["W8-BEN Required"], "boolean"),
          ("w8_exp_received", ["W8-EXP Received?"], "boolean"),
          ("exempt_from_reporting", ["Exempt from Reporting"], "boolean"),
          ("exempt_from_withholding", ["Exempt from Withholding"], "boolean"),
          ("how_id_expiry_date", ["How ID Expiry Date"], "date, pivot, pivot_year_short=65"),
          ("certification_by", ["Certification By"]),
          ("completion_date", ["Completion Date"], "date, prefer_past"),
          ("cra_dividend_nrt_rate", ["CRA Dividend NRT Rate"], "decimal"),
          ("cra_trust_nrt_rate", ["CRA Trust NRT Rate"], "decimal"),
          ("nrt_document_date", ["NRT Document Date"], "date, prefer_past"),
          ("confidentiality_waiver", ["Confidentiality Waiver"], "boolean"),
          ("cra_id_details", ["CRA ID Details"]),
          ("cra_treaty", ["CRA Treaty"], "boolean"),
          ("identification_type_received", ["Ident Type Received"], "integer"),
          ("date_identification_received", ["Date Ident Received"], "date, prefer_past"),
          ("alternate_identification_type", ["Alternate Ident Type"]),
          ("nrt_document_type", ["NRT Document Type"]),
          ("limitation_of_benefits", ["Limitation of Benefits?"]),
          ("type_of_intermediary", ["Type of Intermediary"]),
          ("crs_holder_type", ["CRS Holder Type\u00a0"]),
          ("fatca_certification_status", ["Certification Status"]),
          ("beneficial_owner_id", ["Beneficial Owner ID"]),
          ("holder_type", ["Holder type"]),
          ("holder_sub_type", ["Holder Subtype"]),
          ("renounced_us_citizenship", ["Renounced U.S. Citizenship?"], "boolean"),
          ),
    _feed("clients", "DD_client_table_*.txt",
          ("client_code", ["Client Code"], "integer"),
          ("client_id", ["Client ID"]),
          ("ia_code", ["IA (Client)"]),
          ("residence_code", ["Residence"]),
          ("household_id", ["House ID"]),
          ("status_code", ["Status (Client)"]),
          ("is_dormant", ["Indicates if client is dormant"], "boolean, true_values=YES"),
          ("recipient_type_code", ["Recipient Type"]),
          ("first_name", ["First Name (Client)"]),
          ("last_name", ["Last Name (Client)"]),
          ("branch_code", ["Branch"]),
          ("open_date", ["Open Date (Client)"], "date, prefer_past"),
          ("close_date", ["Client Close Date"], "date, prefer_past"),
          ("citizenship", ["Citizenship"]),
          ("is_us_person", ["US Person"], "boolean, true_values=YES"),
          ("nrt_code", ["NRT Code"]),
          ("birth_date", ["Birth Date (Client)"], "date, prefer_past"),
          ("deceased_date", ["Decease Date (Client)"], "date, prefer_past"),
          ("employee_code", ["Employee"]),
          ("sin", ["SIN"]),
          ("ssn", ["SSN/TIN"]),
          ("corporate_id_type", ["Corp ID Type"]),
          ("corporate_id", ["Corporate ID"]),
          ("verification_id", ["ID Type"]),
          ("consolidate", ["Consolidate"], "boolean, true_values=YES"),
          ("spouse_name", ["Spouse Name"]),
          ("spouse_sin", ["Spousal SIN"]),
          ("spouse_birth_date", ["Spouse Birth Date"], "date, prefer_past"),
          ("monitor_code", ["Monitor Code"]),
          ),
    _feed("crs_records", "DD_crs_table_*.txt",
          ("client_code", ["Client Code"], "integer"),
          ("associated_party_sequence_number", ["Individual Number\u00a0"], "integer"),
          ("sequence_number", ["Record\u00a0"]),
          ("certification_status", ["Certification status"]),
          ("citizenship", ["Citizenship\u00a0"]),
          ("tax_jurisdiction", ["Tax Jurisdiction\u00a0"]),
          ("foreign_taxpayer_id", ["Foreign ID\u00a0"]),
          ("reason_code", ["Reason Code\u00a0"]),
          ("reason_notes", ["Reason Notes"]),
          ("certified_by", ["Certified By\u00a0"]),
          ("completion_date", ["Completion Date\u00a0"], "date, prefer_past"),
          ),
    _feed("documents", "DD_document_table_*.txt",
          ("client_code", ["Client Code"], "integer"),
          ("code", ["Document"]),
          ("date_requested", ["Date Requested (Docs)"], "date, prefer_past"),
          ("date_received", ["Date Received (Docs)"], "date, prefer_past"),
          ("date_approved", ["Approved Date"], "date, prefer_past"),
          ("approved_by", ["Approved User"]),
          ("comments", ["Comments (Docs)"]),
          ),
    _feed("exchange_rates", "DD_exchange_rate_table_*.txt",
          ("date", ["As of"], "date, prefer_past"),
          ("time", ["Time"]),
          ("buy_currency", ["Buy"]),
          ("sell_currency", ["Sell"]),
          ("exchange_rate", ["Rate"], "decimal"),
          ),
    _feed("fee_groups", "DD_fee_group_table*.txt",
          ("group_id", ["Group ID"], "integer"),
          ("group_name", ["Group Name"]),
          ("ia_code", ["IA"]),
          ("money_manager_code", ["Money Mgr Code"]),
          ("fund_type", ["Fund Type"]),
          ("group_portfolio_type", ["Group Type"]),
          ("fee_basis", ["Fee Basis"]),
          ("fee_adjustment_type", ["Fee Adjustment Type"]),
          ("fee_adjustment", ["Fee Adjustment"]),
          ("anniversary_date", ["Anniversary Date"], "date, pivot, pivot_year_short=50"),
          ("number_of_trades_allowed", ["Trades Allowed"], "integer"),
          ("free_trades_available", ["Free Trades Avail"], "integer"),
          ("minimum_fee", ["Minimum Fee"], "decimal"),
          ("rate", ["Rate"], "decimal"),
          ),
    _feed("insider_records", "DD_insider_table_*.txt",
          ("client_code", ["Client Code"], "integer"),
          ("cusip", ["Cusip"]),
          ("relationship_code", ["Relationship Code"]),
          ("creation_date", ["Creation Date"], "date, prefer_past"),
          ),
    _feed("kyc_information", "DD_kyc_table_*.txt",
          ("client_code", ["Client Code"], "integer"),
          ("date_met", ["Date Met"], "date, prefer_past"),
          ("approved_by", ["Approved By"]),
          ("met_ia", ["IA Met?"], "boolean"),
          ("referred_by", ["Referred By"]),
          ("relation_name", ["Relation Name"]),
          ("relation_position", ["Relation Position"]),
          ("bank_account_number", ["Bank Account"]),
          ("bank_check", ["Bank Check?"], "boolean"),
          ("credit_check", ["Credit Check?"], "boolean"),
          ("occupation", ["Occupation"]),
          ("employer_name", ["Employee Name"]),
          ("employer_business_type", ["Employee Type"]),
          ("employer_address", ["Employee Address"]),
          ("years_with_employer", ["Employee Years"]),
          ("sex", ["Sex"]),
          ("marital_status", ["Marital Stat"]),
          ("number_of_dependents", ["Number of Dependents"], "integer"),
          ("spouse_occupation", ["Spouse Occupation"]),
          ("spouse_employer_name", ["Spouse Employer"]),
          ("spouse_employer_business_type", ["Spouse Emp Type"]),
          ("spouse_employer_address", ["Spouse Emp. Address"]),
          ("spouse_years_with_employer", ["Spouse Emp. Years"]),
          ("income", ["Est Earnings"], "decimal"),
          ("net_worth", ["Est Net Worth"], "decimal"),
          ("fixed_assets", ["Fixed Assets"], "decimal"),
          ("liquid_assets", ["Liquid Assets"], "decimal"),
          ("investment_knowledge", ["Invest Knowledge"]),
          ),
    _feed("positions", "DD_position_table_*.txt",
          ("account_number", ["Account Number"]),
          ("currency", ["Funds (Account)"]),
          ("cusip", ["Cusip/Security (Position)"]),
          ("under_cusip", ["Under Cusip (Position)"]),
          ("current_quantity", ["Qty (Position)"], "decimal, negative_suffix=-"),
          ("safekeeping_quantity", ["SFK Qty (Position)"], "decimal, negative_suffix=-"),
          ("segregated_quantity", ["Seg Qty (Position)"], "decimal, negative_suffix=-"),
          ("pending_quantity", ["Pending Qty (Position)"], "decimal, negative_suffix=-"),
          ("cost", ["Cost (Position)"], "decimal, positive_suffix=CR"),
          ("client_name_quantity", ["Client Name Qty (Position)"], "decimal, negative_suffix=-"),
          ("memo_quantity", ["Memo Qty (Position)"], "decimal, negative_suffix=-"),
          ("loan_value_amount", ["Loan Value (Position)"], "decimal, negative_suffix=-"),
          ("market_value_amount", ["Market Value (Position)"], "decimal, negative_suffix=-"),
          ("memo_cost", ["Memo Cost (Position)"], "decimal, negative_suffix=-"),
          ("cost_status", ["Cost Status"]),
          ("cost_status_asof_date", ["Cost Status Asof Date"], "date, prefer_past"),
          ("memo_only", ["Memo Only"], "boolean"),
          ),
    _feed("restrictions", "DD_restriction_table_*.txt",
          ("client_code", ["Client Code"]),
          ("account_number", ["Account"]),
          ("restriction_code", ["Restriction Code"]),
          ("description", ["Description"]),
          ("security_class_code", ["Class"]),
          ("buy_effect_code", ["Buy Effect"]),
          ("sell_effect_code", ["Sell Effect"]),
          ("credit_effect_code", ["Credit Effect"]),
          ("debit_effect_code", ["Debit Effect"]),
          ("switch_effect_code", ["Switch Effect"]),
          ("transfer_in_effect_code", ["Transfer In Effect"]),
          ("transfer_out_effect_code", ["Transfer Out Effect"]),
          ("last_date", ["Last Dt"]),
          ),
    _feed("securities", "DD_security_table_*.txt",
          ("cusip", ["Cusip/Security (Position)", "Cusip/Security (Trans)", "Cusip"]),
          ("security_class_code", ["Security Class"]),
          ("isin", ["ISIN"]),
          ("security_name", ["Name"]),
          ("status", ["Status (Securities)"]),
          ("market", ["Market"]),
          ("primary_symbol", ["Primary Symbol"]),
          ("is_able_to_trade", ["Trades OK"]),
          ("currency", ["Funds"]),
          ("strike_price", ["Strike Price"]),
          ("ask_price", ["Ask"]),
          ("bid_price", ["Bid"]),
          ("last_trade_price", ["Last Trade"]),
          ("loan_value_long_1", ["Firm LV-Long 1"]),
          ("loan_value_long_2", ["Firm LV-Long 2"]),
          ("loan_value_long_3", ["Firm LV-Long 3"]),
          ("loan_value_short_1", ["Firm LV-Short 1"]),
          ("loan_value_short_2", ["Firm LV-Short 2"]),
          ("loan_value_short_3", ["Firm LV-Short 3"]),
          ("decimals", ["Decimals"]),
          ("price_source", ["Price Source"]),
          ("price_factor", ["Price Factor"]),
          ("price_status_code", ["Price Status"]),
          ("has_manual_price", ["Manual Price"]),
          ("incorporation_country_code", ["Incorporation Country"]),
          ("is_us_eci", ["US ECI\u00a0"]),
          ("portfolio_class", ["Portfolio Class"]),
          ("call_put_indicator", ["Call/Put"]),
          ("underlying_symbol", ["Undr Symbol"]),
          ("underlying_cusip", ["Under CUSIP"]),
          ("expiry_date", ["Expiry Date"]),
          ("code", ["Security Code"]),
          ("gics_sub_industry", ["GICS Sub-industry"]),
          ("category", ["Category"]),
          ("has_reduced_margin", ["Reduced Margin"]),
          ("trades_options", ["Trades Options"]),
          ("is_convertible", ["Convertible"]),
          ("is_cds_eligible", ["CDS Elig?"]),
          ("cds_status", ["CDS Status"]),
          ("cds_subtype", ["CDS Subtype"]),
          ("comment", ["Security Comment"]),
          ("fund_class", ["Fund Class"]),
          ("product", ["Product"]),
          ("registered_doc", ["Registered Doc"]),
          ),
    _feed("trades", "DD_contracts_table_*.txt",
          ("account_number", ["Acct Number (Contract)"]),
          ("cusip", ["Cusip/Security (Contract)"]),
          ("trade_number", ["Trade Number"]),
          ("process_date", ["Process"], "date, prefer_past"),
          ("settlement_date", ["Settlement Date"], "date, prefer_past"),
          ("trade_date", ["Trade Date"], "date, prefer_past"),
          ("ia_code", ["IA (Contract)"]),
          ("client_side", ["Client Side (Contract)"], "boolean"),
          ("principal_trade", ["Principal Trade (Order)"], "boolean"),
          ("other_side_account_number", ["Other Side"]),
          ("market", ["Market (Contract)"]),
          ("order_date", ["Order Date"], "date, prefer_past"),
          ("reference_number", ["Ref Number (Contract)"]),
          ("action", ["Buy/Sell (Contract)"]),
          ("bucket_code", ["Bucket Code"]),
          ("quantity", ["Qty"]),
          ("fill_quantity_1", ["Qty 1 (Contract)"], "decimal"),
          ("fill_quantity_2", ["Qty 2 (Contract)"], "decimal"),
          ("fill_quantity_3", ["Qty 3 (Contract)"], "decimal"),
          ("fill_quantity_4", ["Qty 4 (Contract)"], "decimal"),
          ("fill_quantity_5", ["Qty 5 (Contract)"], "decimal"),
          ("currency", ["Funds (Contract)"]),
          ("fill_price_1", ["Fill Price 1 (Contract)"], "decimal"),
          ("fill_price_2", ["Fill Price 2 (Contract)"], "decimal"),
          ("fill_price_3", ["Fill Price 3 (Contract)"], "decimal"),
          ("fill_price_4", ["Fill Price 4 (Contract)"], "decimal"),
          ("fill_price_5", ["Fill Price 5 (Contract)"], "decimal"),
          ("inventory_transfer_price", ["Inventory Transfer Price"], "decimal"),
          ("net_amount", ["Net Amount (Contract)"], "decimal, positive_suffix=CR"),
          ("exchange_rate", ["Exch Rate (Contract)"], "decimal"),
          ("exchange_amount", ["Exch Amount (Contract)"], "decimal, positive_suffix=CR"),
          ("gross_amount", ["Gross Amount (Contract)"], "decimal, negative_suffix=-"),
          ("accrued_interest", ["Accrued Interest"], "decimal, positive_suffix=CR"),
          ("trailers", ["Trailers"]),
          ("kp_trailers", ["KP Trailers (Contract)"]),
          ("full_commission", ["Full Commission"], "boolean"),
          ("commission_basis", ["Comm Basis"]),
          ("basic_commission", ["Basic Commission"], "decimal, positive_suffix=CR"),
          ("commission", ["Commission"], "decimal, negative_suffix=-"),
          ("commission_cents", ["Commission Cents"], "decimal, negative_suffix=-"),
          ("cancelled", ["Cancelled"], "boolean"),
          ("cancel", ["Cancel"], "boolean"),
          ("cancel_date", ["CXL Date"], "date, prefer_past"),
          ("cancel_number", ["CXL Num"], "integer"),
          ("notes", ["Notes"]),
          ("entered_by", ["Entered By"]),
          ("order_number", ["Order Number"]),
          ),
    _feed("transactions", "DD_transaction_table_*.txt",
          ("account_number", ["Acct Number (Trans)"]),
          ("cusip", ["Cusip/Security (Trans)"]),
          ("journal_reference_number", ["Ref Number (Trans)"]),
          ("sequencer", ["Sequencer"]),
          ("time_sequencer", ["Time Seq"]),
          ("transaction_code", ["Transaction Code"]),
          ("ia_code", ["IA (Trans)"]),
          ("process_date", ["Process Date (Trans)"]),
          ("settlement_date", ["Settlement Date (Trans)"]),
          ("trade_date", ["Trade Date (Trans)"]),
          ("description", ["Description (Trans)"]),
          ("currency", ["Funds (Trans)"]),
          ("cash_amount", ["Amount (Trans)"]),
          ("cost", ["Transaction Cost"]),
          ("exchange_rate", ["Exchange Rate (Trans)"]),
          ("int_value", ["Int Val"]),
          ("quantity", ["Qty (Trans)"]),
          ("last_time", ["Last Time (Trans)", "Lst Time"]),
          ("last_user", ["Last User (Trans)", "Last User"]),
          ("statement_code", ["On Statement"]),
          ("item_number", ["Open Item Number"]),
          ("sort", ["Sort"]),
          ("transaction_cancelled", ["Transaction Cancelled"]),
          ("unofficial_transaction", ["Unofficial Transaction"]),
          ),
]}


# Exact field values the reader turns into NULL, besides the empty string.
NULL_TOKENS = ("#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "N/A", "NA",
               "NULL", "NaN", "n/a", "nan", "null")
