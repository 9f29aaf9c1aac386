"""Business rules: each rule set fires, passes and ignores NULL conditions on built rows."""

import datetime as dt

from daybook.operators import rules as V

DAY = dt.date(2026, 2, 26)
ACCOUNT = ("account_number string, client_code int, ia_code string, status string, account_type_code int, "
           "account_type string, sub_type_code string, sub_type string, portfolio_type string, "
           "minimum_commission_check boolean, is_discretionary boolean, option_approval_level_code int, "
           "residence_code string, currency string, opened_date date, __data_as_of_date date")
CLIENT = ("client_code int, residence_code string, ia_code string, birth_date date, recipient_type_code int, "
          "employee_code string, sin string, ssn string, corporate_id string, citizenship string, spouse_name string, "
          "spouse_sin string, spouse_birth_date date, __data_as_of_date date")
PARTY = ("client_code int, sequence_number int, status string, title string, citizenship string, "
         "residence_code string, sin string, ssn string, birth_date date, __data_as_of_date date")
ADDRESS = ("client_code int, sequence_number int, country string, is_structured boolean, city string, "
           "province string, postal_code string, __data_as_of_date date")


def account(number, client, **kw):
    base = dict(account_number=number, client_code=client, ia_code="IA1", status="ACTIVE", account_type_code=0,
                account_type="Cash", sub_type_code=None, sub_type="Cash", portfolio_type="Commission",
                minimum_commission_check=True, is_discretionary=False, option_approval_level_code=0,
                residence_code="ON", currency="CAD", opened_date=dt.date(2010, 1, 1), __data_as_of_date=DAY)
    base.update(kw)
    return tuple(base[c.split()[0]] for c in ACCOUNT.split(", "))


def client(code, **kw):
    base = dict(client_code=code, residence_code="ON", ia_code="IA1", birth_date=dt.date(1970, 1, 1),
                recipient_type_code=1, employee_code="N", sin="123", ssn=None, corporate_id=None, citizenship="CAN",
                spouse_name=None, spouse_sin=None, spouse_birth_date=None, __data_as_of_date=DAY)
    base.update(kw)
    return tuple(base[c.split()[0]] for c in CLIENT.split(", "))


def fired(df):
    return sorted((r["rule_id"], r["entity_id"]) for r in df.collect())


def frames(spark, accounts, clients, parties=(), addresses=()):
    return (spark.createDataFrame(accounts, ACCOUNT), spark.createDataFrame(clients, CLIENT),
            spark.createDataFrame(list(parties), PARTY), spark.createDataFrame(list(addresses), ADDRESS))


def test_account_rules(spark):
    accounts = [
        account("0010000001A", 1),                                                   # clean
        account("0010000002C", 2, portfolio_type="Managed", is_discretionary=False,
                minimum_commission_check=True, ia_code="IA9", residence_code="QC"),
        account("0010000003A", 3, account_type_code=4, account_type="Client-Name", opened_date=None),
        account("0010000004I", 4, sub_type_code="I", sub_type="RRSP", option_approval_level_code=3,
                opened_date=dt.date(1980, 1, 1)),
        account("0010000005A", 5, is_discretionary=None, minimum_commission_check=None),  # NULL flags
        account("0910000006A", 6, portfolio_type="Managed"),                         # out of scope
        account("0010000007A", 7, account_type="COD", account_type_code=1),          # out of scope
    ]
    clients = [client(i) for i in range(1, 8)]
    a, c, _, _ = frames(spark, accounts, clients)
    got = fired(V.account_rules(a, c, today="2026-03-04"))
    assert got == sorted([
        ("DISCRETIONARY_FLAG_001", "0010000002C"), ("MINIMUM_COMMISSION_CHECK_FLAG_001", "0010000002C"),
        ("RESIDENCE_CODE_001", "0010000002C"), ("IA_CODE_001", "0010000002C"), ("SUFFIX_001", "0010000002C"),
        ("TYPE_001", "0010000003A"), ("OPEN_DATE_001", "0010000003A"),
        ("OPTIONS_APPROVAL_LEVEL_CODE_001", "0010000004I"), ("OPEN_DATE_004", "0010000004I"),
    ])
    assert all(r["message"] for r in V.account_rules(a, c).collect())


def test_client_party_address_rules(spark):
    accounts = [account(f"001000000{i}A", i) for i in range(1, 5)]
    clients = [
        client(1),                                                                   # clean person
        client(2, recipient_type_code=3, birth_date=dt.date(1990, 1, 1), spouse_name="X", corporate_id=None),
        client(3, spouse_name="Y", sin=None, corporate_id="C1", birth_date=None),
        client(4, recipient_type_code=None, birth_date=None),                        # neither entity nor person
    ]
    parties = [(1, 1, "ACTIVE", "MR", "CAN", "ON", "999", None, dt.date(1970, 1, 1), DAY),
               (1, 2, "ACTIVE", None, None, "ON", None, None, None, DAY),
               (2, 1, "ACTIVE", "MS", "CAN", "ON", None, None, None, DAY),
               (3, 1, "CLOSED", None, None, None, None, None, None, DAY)]
    addresses = [(1, 1, "CAN", False, None, "ON", "A1A", DAY), (1, 2, "USA", True, "NY", "NY", "1", DAY),
                 (2, 1, "FRA", False, None, None, None, DAY), (3, 1, "CAN", None, "T", "ON", "X", DAY)]
    a, c, p, ad = frames(spark, accounts, clients, parties, addresses)
    assert fired(V.client_rules(a, c, p)) == sorted([
        ("ENTITY_001", "2"), ("ENTITY_002", "2"), ("ENTITY_003", "2"), ("ENTITY_004", "2"),
        ("NON_ENTITY_001", "3"), ("NON_ENTITY_004", "3"), ("NON_ENTITY_005", "3"),
    ])
    assert fired(V.party_rules(a, c, p)) == sorted([
        ("SIN_001", "1 - 1"), ("PRIMARY_PROCESSING_RECORD_001", "1 - 1"),
        ("TITLE_001", "1 - 2"), ("MISSING_DATA_001", "1 - 2"),
    ])
    assert fired(V.address_rules(a, c, ad)) == [("CAN_US_001", "1 - 1"), ("CAN_US_002", "1 - 1")]
    report = V.data_quality_report(a, c, p, ad)
    assert report.count() == 13
    assert set(report.columns) == set(V.VIOLATION_COLUMNS)
