"""Sets of archived images on made-up listings and ledger rows."""

from __future__ import annotations

import datetime as dt

from granary import schemas
from granary.plans.scenes import SCENE_SETS_SQL, scene_sets, scene_sets_job
from tests.conftest import assert_same_rows, duck_for

DAY = dt.date(2025, 3, 1)


def _title(satellite="S2A", day="20250301", tile="33UUP", end="x"):
    return f"{satellite}_MSIL1C_{day}T101010_N0510_T{tile}_{end}"


def _at(n):
    return dt.datetime(2025, 3, 2, n)


def test_sets_count_each_product_once(spark):
    listing = lambda uuid, title, n=0: (uuid, title, None, None, None, None, _at(n))
    row = lambda uuid, title, status, n=None, at=None: (uuid, title, None, _at(n) if n else None, None, False, 1, at, status)
    products = spark.createDataFrame([
        listing("a", _title()), listing("a", _title()), listing("b", _title(tile="01CAA"), 1), listing("b", _title(), 2),  # the latest title counts
        listing("c", _title("S2B")), listing("d", _title(day="20251301")), listing("e", _title(tile="33uup")), listing("f", "S2A_20250301_T33UUP_"),
        listing("g", None), listing(None, _title())], schemas.PRODUCTS)
    granule = spark.createDataFrame([
        row("a", _title(), "SUCCESS", 3, "z"), row("a", _title(), "ARCHIVED", 5, "y"), row("a", _title(), "ERROR", 9, "lost"), row("b", "t", "SUCCESS", 4, "y"),
        row("c", _title("S2B"), "success", 4, "no"), row("g", _title(), "SUCCESS", 4, "no"),
        row("h", _title("S2C"), "SUCCESS"), row("i", _title("S2C"), "NOT_STARTED")], schemas.GRANULE)
    assert sorted(tuple(r) for r in scene_sets(products, granule).collect()) == [
        ("33UUP", "S2A", DAY, 2, 2, True, _at(5), ["y", "z"]),
        ("33UUP", "S2B", DAY, 1, 0, False, None, []),
        ("33UUP", "S2C", DAY, 2, 1, False, None, [])]
    assert scene_sets(products.limit(0), granule.limit(0)).count() == 0


def test_sets_equal_sql(spark, odd_dir):
    assert_same_rows(scene_sets_job(spark, odd_dir), duck_for(odd_dir).execute(SCENE_SETS_SQL))
