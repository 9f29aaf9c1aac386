"""Jobs compared with their reference SQL, run by DuckDB over the same tables."""

import glob
import os
from pathlib import Path

import duckdb
import pytest

from daybook.plans import calendar as K
from daybook.plans import history as H
from daybook.plans import quality as DQ
from daybook.plans import landing as L
from daybook.plans import landing_sql as LQ
from daybook.plans import snapshots as S
from daybook.plans import snapshots_sql as SQ

SQL_DIR = Path(S.__file__).parent / "sql"

CASES = {
    "clients_snapshot": (SQ.CLIENTS_SNAPSHOT_SQL, S.clients_snapshot),
    "accounts_snapshot": (SQ.ACCOUNTS_SNAPSHOT_SQL, S.accounts_snapshot),
    "addresses_snapshot": (SQ.ADDRESSES_SNAPSHOT_SQL, S.addresses_snapshot),
    "associated_parties_snapshot": (SQ.ASSOCIATED_PARTIES_SNAPSHOT_SQL, S.associated_parties_snapshot),
    "securities_snapshot": (SQ.SECURITIES_SNAPSHOT_SQL, S.securities_snapshot),
    "trades_snapshot": (SQ.TRADES_SNAPSHOT_SQL, S.trades_snapshot),
    "account_history_scd2": (SQ.ACCOUNT_HISTORY_SCD2_SQL, H.account_history_scd2),
    "client_history_scd2": (SQ.CLIENT_HISTORY_SCD2_SQL, H.client_history_scd2),
    "quality_scope": (SQ.QUALITY_SCOPE_SQL, DQ.quality_scope),
    "delivery_date_coverage_audit": ((SQL_DIR / "delivery_date_coverage_audit.sql").read_text(),
                                     K.delivery_date_coverage_audit),
    "market_holidays": ((SQL_DIR / "market_holidays.sql").read_text(), K.market_holidays),
    "business_day_calendar": ((SQL_DIR / "business_day_calendar.sql").read_text(), K.business_day_calendar),
    "file_content_hashes": ((SQL_DIR / "file_content_hashes.sql").read_text(), L.file_content_hashes),
    "landing_file_discovery": (LQ.LANDING_FILE_DISCOVERY_SQL, L.landing_file_discovery),
    "pending_files": (LQ.PENDING_FILES_SQL, L.pending_files),
}


@pytest.fixture(scope="module")
def duck(data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con, folder


def _plain(row):
    return tuple(v.replace(tzinfo=None) if getattr(v, "tzinfo", None) else v for v in row)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, duck, name):
    con, folder = duck
    sql, job = CASES[name]
    result = con.execute(sql)
    want = sorted((_plain(r) for r in result.fetchall()), key=repr)
    df = job(spark, folder)
    got = sorted((_plain(tuple(r)) for r in df.collect()), key=repr)
    assert [d[0] for d in result.description] == df.columns
    assert got == want
