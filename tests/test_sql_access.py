import datetime as dt
import uuid

import pytest
from roadlens.plans.sql_access import INCIDENTS_PER_YEAR_SQL, ad_hoc_sql
from roadlens.session import read_table
from tests.compare import assert_same


def test_ad_hoc_sql_matches_duckdb(spark, sf_mid):
    assert_same(ad_hoc_sql(spark, sf_mid), sf_mid, INCIDENTS_PER_YEAR_SQL)


def test_ad_hoc_sql_raises_by_default(spark, sf_mid):
    with pytest.raises(Exception):
        ad_hoc_sql(spark, sf_mid, "SELECT no_such_column FROM incident_store")


def test_ad_hoc_sql_empty_on_request(spark, sf_mid):
    assert ad_hoc_sql(spark, sf_mid, "SELEC nothing", on_error="empty").count() == 0
