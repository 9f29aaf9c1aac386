"""Data-quality scope and business rules, one violation row per (entity, failed rule).

Rules are data: each is (rule_id, severity, condition, columns read). ``rule_fanout`` turns a
list of rules into a single projection that builds an array of the failed rules per
row and explodes it, so every rule set is evaluated in one pass over its input.
A NULL condition is not a violation. A violation's message names the rule and shows the
columns that it read, with their values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY = "__data_as_of_date"
TODAY = "2026-03-04"
VIOLATION_COLUMNS = ["rule_group", "rule_id", "severity", "entity_type", "entity_id", "message"]


@dataclass(frozen=True)
class Rule:
    rule_id: str
    severity: str
    condition: Column
    reads: str  # names of the columns it looks at, separated by spaces


def violation_text(rule: Rule) -> Column:
    """The rule's id and what it read, such as ``SUFFIX_001 failed: currency=CAD, opened_date=null``."""
    values = [F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("null"))) for c in rule.reads.split()]
    return F.concat(F.lit(f"{rule.rule_id} failed: "), F.concat_ws(", ", *values))


def rule_fanout(df: DataFrame, rules: list[Rule], rule_group: str, entity_type: str, entity_id: Column) -> DataFrame:
    """Violations of ``rules`` over ``df`` in one scan."""
    candidates = F.array(*[
        F.struct(F.lit(r.rule_id).alias("rule_id"), F.lit(r.severity).alias("severity"),
                 F.coalesce(r.condition, F.lit(False)).alias("hit"), violation_text(r).alias("message"))
        for r in rules])
    failed = F.filter(candidates, lambda x: x["hit"])
    return (df.select(entity_id.cast("string").alias("entity_id"), F.explode(failed).alias("r"))
            .select(F.lit(rule_group).alias("rule_group"), F.col("r.rule_id").alias("rule_id"),
                    F.col("r.severity").alias("severity"), F.lit(entity_type).alias("entity_type"),
                    "entity_id", F.col("r.message").alias("message")))


# ---- scope ---------------------------------------------------------------------------------

def latest_day(accounts: DataFrame) -> DataFrame:
    """One row: the newest day of the accounts snapshot; it anchors every entity."""
    return accounts.agg(F.max(DAY).alias("latest_day"))


def on_day(df: DataFrame, day: DataFrame) -> DataFrame:
    """Rows of ``df`` on the one day held by ``day``."""
    return df.join(day, F.col(DAY) == F.col("latest_day"), "left_semi")


def scoped_accounts(accounts: DataFrame) -> DataFrame:
    """Client accounts of the latest day that the rules apply to, with rule flags."""
    n = F.col("account_number")
    in_scope = (n.startswith("0") & ~n.startswith("091") & ~n.startswith("093")
                & (F.col("status") == "ACTIVE") & F.col("account_type").isNotNull()
                & (F.col("account_type") != "COD"))
    return (on_day(accounts, latest_day(accounts)).filter(in_scope).withColumns({
        "account_number_prefix": F.substring(n, 1, 3),
        "account_number_suffix": F.substring(n, -1, 1),
        "is_managed": F.col("portfolio_type") == "Managed",
        "is_sma": F.col("portfolio_type") == "SMA",
        "is_fee_based": F.col("portfolio_type") == "Fee-Based",
        "is_commission": F.col("portfolio_type") == "Commission",
        "is_registered": F.col("sub_type_code").isNotNull(),
    }))


def quality_scope(accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """In-scope accounts of the latest day with their flags and whether the client exists."""
    day = latest_day(accounts)
    scoped = scoped_accounts(accounts)
    present = on_day(clients, day).select("client_code").distinct().withColumn("has_client", F.lit(True))
    return (scoped.join(present, "client_code", "left")
            .select("account_number", "client_code", "account_number_prefix", "account_number_suffix",
                    "is_managed", "is_sma", "is_fee_based", "is_commission", "is_registered",
                    F.coalesce(F.col("has_client"), F.lit(False)).alias("has_client")))


def scoped_clients(accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Latest-day clients holding an in-scope account, with entity and professional flags."""
    day = latest_day(accounts)
    code = F.col("recipient_type_code")
    return (on_day(clients, day)
            .join(scoped_accounts(accounts).select("client_code"), "client_code", "left_semi")
            .withColumns({"is_entity": ~code.isin(1, 2), "is_person": code.isin(1, 2),
                          "is_professional": F.col("employee_code").isin("Y", "P")}))


def scoped_parties(accounts: DataFrame, clients: DataFrame, parties: DataFrame) -> DataFrame:
    """Latest-day ACTIVE parties of scoped clients."""
    day = latest_day(accounts)
    return (on_day(parties, day).filter(F.col("status") == "ACTIVE")
            .join(scoped_clients(accounts, clients).select("client_code"), "client_code", "left_semi"))


# ---- account rules -------------------------------------------------------------------------

# Allowed account-number suffixes by (account type code, currency); anything else violates.
SUFFIXES_BY_TYPE = {
    (0, "CAD"): "AIJKNOPQSTVWXYZ", (0, "USD"): "B6RU",
    (1, "CAD"): "C", (1, "USD"): "D",
    (2, "CAD"): "EL", (2, "USD"): "FM",
    (3, "CAD"): "G", (3, "USD"): "H",
    (4, "CAD"): "A", (4, "USD"): "B",
}
# Allowed suffixes by (registered sub-type code, currency); None is a non-registered account,
# and an empty string means no suffix is allowed.
SUFFIXES_BY_SUB_TYPE = {
    (None, "CAD"): "ACEGLN", (None, "USD"): "BDFHM",
    ("I", "CAD"): "I", ("I", "USD"): "R",
    ("J", "CAD"): "J", ("J", "USD"): "",
    ("L", "CAD"): "K", ("L", "USD"): "U",
    ("C", "CAD"): "O", ("C", "USD"): "R",
    ("P", "CAD"): "P", ("P", "USD"): "R",
    ("T", "CAD"): "Q", ("T", "USD"): "6",
    ("N", "CAD"): "T", ("N", "USD"): "R",
    ("X", "CAD"): "X", ("X", "USD"): "R",
    ("R", "CAD"): "SU", ("R", "USD"): "U",
    ("S", "CAD"): "Y", ("S", "USD"): "U",
    ("G", "CAD"): "V", ("G", "USD"): "",
    ("D", "CAD"): "W", ("D", "USD"): "",
    ("V", "CAD"): "Z", ("V", "USD"): "",
    ("E", "CAD"): "Z", ("E", "USD"): "",
}


def _suffix_listed(code: str, table: dict) -> Column:
    """Whether ``table`` lists the account's suffix for its (code, currency)."""
    listed = [f"{'none' if k is None else k} {currency} {letter}" for (k, currency), letters in table.items()
              for letter in letters]
    return F.concat_ws(" ", F.coalesce(F.col(code).cast("string"), F.lit("none")), "currency",
                       "account_number_suffix").isin(listed)


def _client_facts(accounts: DataFrame, clients: DataFrame, *columns: str) -> DataFrame:
    """Scoped clients with ``columns`` renamed to ``client_<column>``, for comparison with other entities."""
    return scoped_clients(accounts, clients).select("client_code", *[F.col(c).alias(f"client_{c}") for c in columns])


def account_rules(accounts: DataFrame, clients: DataFrame, today: str = TODAY) -> DataFrame:
    """The fourteen account coding rules over in-scope accounts joined to their clients."""
    df = scoped_accounts(accounts).join(
        _client_facts(accounts, clients, "residence_code", "ia_code", "birth_date"), "client_code", "inner")
    A = F.col
    advised = A("portfolio_type").isin("Managed", "SMA")
    no_minimum = A("portfolio_type").isin("Managed", "SMA", "Fee-Based")
    rules = [
        Rule("DISCRETIONARY_FLAG_001", "ERROR", advised & ~A("is_discretionary"), "portfolio_type is_discretionary"),
        Rule("DISCRETIONARY_FLAG_002", "ERROR", ~advised & A("is_discretionary"), "portfolio_type is_discretionary"),
        Rule("MINIMUM_COMMISSION_CHECK_FLAG_001", "ERROR", no_minimum & A("minimum_commission_check"),
             "portfolio_type minimum_commission_check"),
        Rule("MINIMUM_COMMISSION_CHECK_FLAG_002", "ERROR", A("is_commission") & ~A("minimum_commission_check"),
             "portfolio_type minimum_commission_check"),
        Rule("TYPE_001", "WARNING", A("account_type_code") == 4, "account_type_code account_type"),
        Rule("RESIDENCE_CODE_001", "ERROR", A("residence_code") != A("client_residence_code"),
             "residence_code client_residence_code"),
        Rule("SUFFIX_001", "ERROR", ~_suffix_listed("account_type_code", SUFFIXES_BY_TYPE),
             "account_number_suffix currency account_type"),
        Rule("SUFFIX_002", "ERROR", ~_suffix_listed("sub_type_code", SUFFIXES_BY_SUB_TYPE),
             "account_number_suffix currency sub_type"),
        Rule("OPTIONS_APPROVAL_LEVEL_CODE_001", "ERROR", A("is_registered") & (A("option_approval_level_code") > 2),
             "sub_type option_approval_level_code"),
        Rule("OPEN_DATE_001", "ERROR", A("opened_date").isNull(), "opened_date"),
        Rule("OPEN_DATE_002", "ERROR", A("opened_date") > F.lit(today).cast("date"), "opened_date"),
        Rule("OPEN_DATE_003", "WARNING", A("opened_date") < A("client_birth_date"), "opened_date client_birth_date"),
        Rule("OPEN_DATE_004", "WARNING", A("opened_date") < F.add_months("client_birth_date", 12 * 18),
             "opened_date client_birth_date"),
        Rule("IA_CODE_001", "ERROR", A("ia_code") != A("client_ia_code"), "ia_code client_ia_code"),
    ]
    return rule_fanout(df, rules, "ACCOUNT_CODING", "account", A("account_number"))


# ---- client rules --------------------------------------------------------------------------

SPOUSE = ("spouse_name", "spouse_sin", "spouse_birth_date")


def client_rules(accounts: DataFrame, clients: DataFrame, parties: DataFrame, today: str = TODAY) -> DataFrame:
    """The twelve client coding rules over clients holding an in-scope account."""
    party_counts = scoped_parties(accounts, clients, parties).groupBy("client_code").agg(
        F.count(F.lit(1)).alias("active_parties"))
    df = (scoped_clients(accounts, clients).join(party_counts, "client_code", "left")
          .fillna(0, ["active_parties"]))
    A = F.col
    entity, person = A("is_entity"), A("is_person")
    today_d = F.lit(today).cast("date")
    spouse_fields = sum(A(c).isNotNull().cast("int") for c in SPOUSE)
    spouse = " ".join(SPOUSE)
    rules = [
        Rule("MISSING_DATA_001", "WARNING", F.coalesce("sin", "ssn", "corporate_id").isNull(), "sin ssn corporate_id"),
        Rule("ENTITY_001", "ERROR", entity & (spouse_fields > 0), spouse),
        Rule("ENTITY_002", "ERROR", entity & A("birth_date").isNotNull(), "birth_date"),
        Rule("ENTITY_003", "ERROR", entity & A("corporate_id").isNull(), "corporate_id"),
        Rule("ENTITY_004", "ERROR", entity & (A("active_parties") < 2), "active_parties"),
        # One rule for each spouse field that is given while another is not.
        *[Rule(f"NON_ENTITY_00{i}", "WARNING", person & A(c).isNotNull() & (spouse_fields < len(SPOUSE)), spouse)
          for i, c in enumerate(SPOUSE, 1)],
        Rule("NON_ENTITY_004", "ERROR", person & A("corporate_id").isNotNull(), "corporate_id"),
        Rule("NON_ENTITY_005", "ERROR", person & A("birth_date").isNull(), "birth_date"),
        Rule("NON_ENTITY_006", "ERROR", person & (A("birth_date") > today_d), "birth_date"),
        Rule("NON_ENTITY_007", "WARNING", person & (A("birth_date") < F.add_months(today_d, -12 * 150)), "birth_date"),
    ]
    return rule_fanout(df, rules, "CLIENT_CODING", "client", A("client_code"))


# ---- associated party and address rules ----------------------------------------------------

# What the primary party must share with its client, in the order of the rule numbers.
SHARED_WITH_CLIENT = ("sin", "ssn", "citizenship", "residence_code", "birth_date")


def _numbered_entity() -> Column:
    return F.concat(F.col("client_code").cast("string"), F.lit(" - "), F.col("sequence_number").cast("string"))


def party_rules(accounts: DataFrame, clients: DataFrame, parties: DataFrame) -> DataFrame:
    """The eight associated-party rules, including agreement of the primary party with the client."""
    df = scoped_parties(accounts, clients, parties).join(
        _client_facts(accounts, clients, *SHARED_WITH_CLIENT), "client_code", "inner")
    A = F.col
    rules = [
        Rule("TITLE_001", "ERROR", A("title").isNull(), "title"),
        Rule("MISSING_DATA_001", "ERROR", A("citizenship").isNull() | A("residence_code").isNull(),
             "citizenship residence_code"),
        Rule("SIN_001", "WARNING", A("sin").startswith("9"), "sin"),
        *[Rule(f"PRIMARY_PROCESSING_RECORD_00{i}", "ERROR", (A("sequence_number") == 1) & (A(c) != A(f"client_{c}")),
               f"{c} client_{c}") for i, c in enumerate(SHARED_WITH_CLIENT, 1)],
    ]
    return rule_fanout(df, rules, "ASSOCIATED_PARTY_CODING", "associated_party", _numbered_entity())


def address_rules(accounts: DataFrame, clients: DataFrame, addresses: DataFrame) -> DataFrame:
    """Canadian and US addresses of scoped clients must be structured and complete."""
    df = (on_day(addresses, latest_day(accounts))
          .join(scoped_clients(accounts, clients).select("client_code"), "client_code", "inner"))
    A = F.col
    north_american = A("country").isin("CAN", "USA")
    rules = [
        Rule("CAN_US_001", "ERROR", north_american & ~A("is_structured"), "country is_structured"),
        Rule("CAN_US_002", "ERROR",
             north_american & (A("city").isNull() | A("province").isNull() | A("postal_code").isNull()),
             "country city province postal_code"),
    ]
    return rule_fanout(df, rules, "ADDRESS_CODING", "address", _numbered_entity())


def data_quality_report(accounts: DataFrame, clients: DataFrame, parties: DataFrame, addresses: DataFrame,
                        today: str = TODAY) -> DataFrame:
    """All account, client, party and address violations of the latest day."""
    return (account_rules(accounts, clients, today)
            .unionByName(client_rules(accounts, clients, parties, today))
            .unionByName(party_rules(accounts, clients, parties))
            .unionByName(address_rules(accounts, clients, addresses)))


# ---- transaction rules ---------------------------------------------------------------------

def transaction_rule_set() -> list[Rule]:
    """Replaceable rule list applied to this year's transactions."""
    return [Rule("DISCRETIONARY_FLAG_001", "ERROR", F.col("currency") == "USD", "currency")]


def transaction_rules(transactions: DataFrame, accounts: DataFrame, clients: DataFrame, today: str = TODAY,
                      rules: list[Rule] | None = None) -> DataFrame:
    """Rules over transactions after 31 December of last year, with dimensions at the latest process date."""
    year_start = F.make_date(F.year(F.lit(today).cast("date")) - 1, F.lit(12), F.lit(31))
    current = transactions.filter(F.col("process_date") > year_start)
    latest = current.agg(F.max("process_date").alias("latest_day"))
    acc = on_day(accounts, latest).select("account_number", "client_code")
    cli = on_day(clients, latest).select("client_code")
    df = current.join(acc, "account_number", "inner").join(cli, "client_code", "inner")
    return rule_fanout(df, rules or transaction_rule_set(), "TRANSACTION_VALIDATION", "transaction",
                       F.col("journal_reference_number"))
