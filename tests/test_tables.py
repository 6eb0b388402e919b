"""Table changes and the run lifecycle: against SQL, brute force and hand-made rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from granary import schemas
from granary.operators import tables as tb
from granary.plans import table_jobs as tj
from granary.sources.csv_files import csv_cells, csv_scan_job, parse_csv_document, split_document
from granary.sources.tables import read_table, table_path
from tests.conftest import assert_same_rows, duck_for

CASES = [
    (tj.constraint_violations_job, tj.CONSTRAINT_VIOLATIONS_SQL),
    (tj.update_by_key_job, tj.UPDATE_BY_KEY_SQL),
    (tj.delete_by_key_job, tj.DELETE_BY_KEY_SQL),
    (tj.schema_conform_job, tj.SCHEMA_CONFORM_SQL),
    (tj.open_jobs_job, tj.OPEN_JOBS_SQL),
    (tj.register_granules_job, tj.REGISTER_GRANULES_SQL),
    (tj.close_jobs_job, tj.CLOSE_JOBS_SQL),
    (tj.fail_stale_jobs_job, tj.FAIL_STALE_JOBS_SQL),
    (tj.apply_transfers_job, tj.APPLY_TRANSFERS_SQL),
    (tj.failure_logs_job, tj.FAILURE_LOGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck.execute(sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_for(odd_dir).execute(sql))


def _granule(spark, rows):
    return spark.createDataFrame(rows, schemas.GRANULE)


def test_update_sets_null_and_ignores_unknown_key(spark):
    job = spark.createDataFrame(
        [(1, "n", dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2), None, True, 0, "SUCCESS", None)], schemas.JOB)
    batch = tb.update_batch(spark, [(1, {"end_time": None}), (7, {"status": "FAILED"}),
                                    (1, {"status": "STARTED"}), (1, {"status": "FAILED"})], "id", schemas.JOB)
    rows = tb.update_by_key(job, batch, "id").collect()
    assert len(rows) == 1 and rows[0].end_time is None and rows[0].status == "FAILED"
    assert rows[0].start_time == dt.datetime(2025, 1, 1)


def test_insert_rows_defaults_and_keys(spark):
    job_log = spark.createDataFrame([(5, None, None, "INFO", "s", "")], schemas.JOB_LOG)
    batch = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "job_id bigint, summary string") \
        .withColumn("logged_at", F.lit("2025-05-04 00:00:00").cast("timestamp_ntz")).repartition(3)
    out = tb.insert_rows(job_log, batch, "job_log").collect()
    assert sorted(r.id for r in out) == [6, 7, 8]
    assert {r.log_level for r in out} == {"INFO"} and {r.details for r in out} == {None}
    with pytest.raises(ValueError):
        tb.insert_rows(job_log, spark.createDataFrame([(5, "x")], "id bigint, summary string"), "job_log")


def test_constraint_rules_on_hand_rows(spark):
    g = _granule(spark, [
        ("a", "t", None, None, None, False, 99, None, "error"),
        ("a", None, None, None, None, False, None, None, "SUCCESS"),
    ])
    job = spark.createDataFrame([], schemas.JOB)
    log = spark.createDataFrame([], schemas.JOB_LOG)
    got = {tuple(r) for r in tb.constraint_violations({"granule": g, "job": job, "job_log": log}).collect()}
    assert got == {("granule", "a", "duplicate_key", "uuid"), ("granule", "a", "enum", "download_status"),
                   ("granule", "a", "not_null", "title")}


def test_write_refuses_own_input(spark, sf_dir):
    df = read_table(spark, sf_dir, "granule")
    with pytest.raises(ValueError):
        tb.write_table(df, table_path(sf_dir, "granule"))


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_csv_scan_matches_python_reader(spark, request, folder):
    sf_dir = request.getfixturevalue(folder)
    files = pq.read_table(os.path.join(sf_dir, "upsert_files.parquet")).to_pylist()
    expected = []
    for f in files:
        header, rows = parse_csv_document(f["content"])
        for i, rec in enumerate(rows, start=1):
            expected += [(f["file_name"], i, c, v) for c, v in zip(header, rec)]
    got = [tuple(r) for r in csv_scan_job(spark, sf_dir).collect()]
    assert sorted(got) == sorted(expected)


def test_csv_parsing_edges():
    # made-up CSV text for the test
    text = '\ufeffuuid,title\r\n"a","x, ""quoted""\r\nline"\r\nb,\r\n'
    header, rows = parse_csv_document(text)
    assert header == ["uuid", "title"]
    assert rows == [["a", 'x, "quoted"\r\nline'], ["b", ""]]


# made-up CSV text for the test: quoted line ends, doubled quotes, a stray quote, a lone CR, blank lines, short and wide records
LARGE_CSV = "\ufeffuuid,title,size\r\n" + "".join(
    f'u{i},"line {i}\r\nsaid ""so"", twice\n",{i}\r\nv{i},5" wide\n\nw{i},a\rb,c,surplus\n' for i in range(400))


@pytest.mark.parametrize("text", [LARGE_CSV, LARGE_CSV + "last,one", "a,b\n", "a,b", "", "\n\n", "a\n1\n\n\n"])
@pytest.mark.parametrize("letters", [1, 50, 3_000, 10**6])
def test_parts_of_a_csv_file_hold_its_records_once(text, letters):
    header, rows = parse_csv_document(text)
    parts = list(split_document(text, letters))
    found = []
    for names, first, part in parts:
        assert names == header and first == len(found) + 1
        # The header stands before each part, so that the parser fills short records alike.
        found += parse_csv_document(",".join(names) + "\n" + part)[1]
    assert found == rows and [first for _, first, _ in parts].count(1) == (1 if header else 0)


@pytest.mark.parametrize("whole", [False, True])
def test_several_tasks_parse_one_csv_file(spark, whole):
    files = spark.createDataFrame([("large.csv", LARGE_CSV), ("small.csv", "a,b\n1\n"), ("none.csv", None)], "file_name string, content string")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        cells = csv_cells(files, whole, part_letters=2_000)
        tasks = cells.filter("file_name = 'large.csv'").select(F.spark_partition_id()).distinct().count()
        in_parts = sorted(map(tuple, cells.collect()), key=repr)
    finally:
        spark.conf.set(setting, before)
    assert tasks > 1
    assert in_parts == sorted(map(tuple, csv_cells(files, whole).collect()), key=repr)
    assert ("small.csv", 1, "b", "") in in_parts and (("small.csv", 0, "a", "a") in in_parts) == whole


def test_csv_upsert_last_row_wins_and_bad_file_changes_nothing(spark):
    g = _granule(spark, [("a", "old", None, None, "C1", True, 1, None, "SUCCESS"),
                         ("a", "old", None, None, "C1", True, 1, None, "ERROR"),
                         ("k", "keep", None, None, None, False, 1, None, "ERROR")])
    t0 = dt.datetime(2025, 1, 1)
    # made-up upload files for the test
    files = spark.createDataFrame([
        ("f1.csv", "granule", t0, "uuid,title,checksum\na,first,X\nn,new,\na,second,\n"),
        ("f2.csv", "granule", t0 + dt.timedelta(days=1), "validated,uuid\nTRUE,n\n"),
        ("f3.csv", "granule", t0 + dt.timedelta(days=2), "uuid,validated\nk,maybe\n"),
    ], schemas.UPSERT_FILES)
    merged, report = tb.csv_upsert(g, files, "granule")
    rows = sorted((tuple(r) for r in merged.collect()), key=repr)
    by = {}
    for r in merged.collect():
        by.setdefault(r.uuid, []).append(r)
    assert [(r.title, r.checksum, r.download_status) for r in sorted(by["a"], key=lambda r: r.download_status)] == \
        [("second", "", "ERROR"), ("second", "", "SUCCESS")]
    assert (by["n"][0].title, by["n"][0].validated, by["n"][0].download_status, by["n"][0].checksum) == \
        ("new", True, "NOT_STARTED", "")
    assert by["k"][0].validated is False
    assert len(rows) == 4
    rep = {r.file_name: (r.status, r.updated_rows) for r in report.collect()}
    assert rep == {"f1.csv": ("applied", 3), "f2.csv": ("applied", 1), "f3.csv": ("rejected", 1)}


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_csv_upsert_brute_force(spark, request, folder):
    sf_dir = request.getfixturevalue(folder)
    merged = tj.csv_upsert_job(spark, sf_dir).collect()
    granule = pq.read_table(os.path.join(sf_dir, "granule.parquet")).to_pylist()
    files = sorted((f for f in pq.read_table(os.path.join(sf_dir, "upsert_files.parquet")).to_pylist()
                    if f["target_table"] == "granule"), key=lambda f: (f["uploaded_at"], f["file_name"]))
    types = {f.name: f.dataType.simpleString() for f in schemas.GRANULE.fields}

    def cast(col, v):
        t = types[col]
        if t == "string":
            return True, v
        if v == "":
            return True, None
        try:
            if t == "boolean":
                if v.lower() not in ("true", "false"):
                    return False, None
                return True, v.lower() == "true"
            if t == "bigint":
                return True, int(v)
            if t == "timestamp_ntz":
                return True, dt.datetime.fromisoformat(v)
        except ValueError:
            return False, None
        return False, None

    changes: dict = {}
    for f in files:
        header, rows = parse_csv_document(f["content"])
        if "uuid" not in header or any(h not in types for h in header):
            continue
        parsed = []
        ok = True
        for rec in rows:
            vals = {}
            for h, v in zip(header, rec):
                good, value = cast(h, v)
                ok = ok and good
                vals[h] = value
            parsed.append(vals)
        if not ok:
            continue
        for vals in parsed:
            changes.setdefault(vals["uuid"], {}).update({k: v for k, v in vals.items() if k != "uuid"})
    expected = []
    known = {g["uuid"] for g in granule}
    for g in granule:
        row = dict(g)
        row.update(changes.get(g["uuid"], {}))
        expected.append(tuple(row[c] for c in types))
    for u, vals in changes.items():
        if u not in known:
            row = {c: None for c in types}
            row.update({"uuid": u, "validated": False, "download_status": "NOT_STARTED"})
            row.update(vals)
            expected.append(tuple(row[c] for c in types))
    got = [tuple(r) for r in merged]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert read_table(spark, sf_dir, "granule").count() <= len(got)


def test_schema_conform_needs_fill_for_required(spark):
    df = spark.createDataFrame([(1,)], "id bigint")
    with pytest.raises(ValueError):
        tb.conform(df, schemas.JOB_LOG, required=("logged_at",))
    out = tb.conform(df, schemas.JOB_LOG, fills={"logged_at": "2025-01-01 00:00:00"}, required=("logged_at",))
    assert out.collect()[0].logged_at == dt.datetime(2025, 1, 1)


def test_written_output_reads_back(spark, sf_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="granary-out-"), "job")
    written = tj.fail_stale_jobs_job(spark, sf_dir, output=out)
    assert written.count() == tj.fail_stale_jobs_job(spark, sf_dir).count()


def test_ledger_scan_checks_declared_schema(spark, sf_dir):
    from granary.sources.tables import ledger_scan
    df = ledger_scan(spark, table_path(sf_dir, "granule"))
    assert df.schema == schemas.GRANULE
    bad = os.path.join(tempfile.mkdtemp(prefix="granary-bad-"), "granule")
    spark.range(3).withColumnRenamed("id", "uuid").write.parquet(bad)
    with pytest.raises(ValueError):
        ledger_scan(spark, bad)


def test_ledger_scan_checks_every_file(spark, sf_dir):
    from granary.sources.tables import ledger_scan
    folder = os.path.join(tempfile.mkdtemp(prefix="granary-mixed-"), "granule")
    granule = read_table(spark, sf_dir, "granule").limit(50)
    granule.coalesce(1).write.parquet(folder)
    granule.coalesce(1).write.mode("append").parquet(folder)
    assert ledger_scan(spark, folder).count() == 100
    granule.drop("checksum").coalesce(1).write.mode("append").parquet(folder)
    with pytest.raises(ValueError, match="checksum"):
        ledger_scan(spark, folder)


def test_batches_inserted_at_once_share_no_id(spark):
    job_log = spark.createDataFrame([(150, None, None, "INFO", "s", "d")], schemas.JOB_LOG)
    batch = spark.range(40).selectExpr("cast(id as string) AS summary").repartition(5)
    ids = [r.id for writer in range(3) for r in tb.insert_rows(job_log, batch, "job_log", writer, 3).collect()]
    assert len(set(ids)) == 120 and min(ids) > 150
    with pytest.raises(ValueError):
        tb.insert_rows(job_log, batch, "job_log", 3, 3)


def test_csv_report_knows_headers_and_surplus_fields(spark):
    # Made-up uploads: a header alone, a record with two fields too many, and a good file.
    files = spark.createDataFrame([
        (name, "granule", None, text) for name, text in (
            ("header", "uuid,title\n"), ("wide", "uuid,title\na,b,c,d\n"), ("good", "uuid,title\na,new\nb,new\n"), ("empty", ""))],
        schemas.UPSERT_FILES)
    merged, report = tb.csv_upsert(_granule(spark, [("a", "old", None, None, None, False, 1, None, "SUCCESS")]), files, "granule")
    assert {(r.file_name, r.status, r.updated_rows) for r in report.collect()} == {
        ("header", "applied", 0), ("wide", "rejected", 1), ("good", "applied", 2), ("empty", "rejected", 0)}
    assert {(r.uuid, r.title) for r in merged.collect()} == {("a", "new"), ("b", "new")}


def test_jobs_append_to_the_next_version(spark, small_dir):
    out = tempfile.mkdtemp(prefix="granary-out-")
    for name, job in (("job", tj.open_jobs_job), ("granule", tj.register_granules_job), ("job_log", tj.append_logs_job)):
        new = job(spark, small_dir, output=f"{out}/{name}")
        before, after = read_table(spark, small_dir, name), spark.read.parquet(f"{out}/{name}")
        assert new.count() > 0 and after.count() == before.count() + new.count()


def test_a_write_may_not_add_violations(spark, small_dir):
    out = tempfile.mkdtemp(prefix="granary-out-")
    with pytest.raises(ValueError, match="new constraint violations"):
        tj.update_by_key_job(spark, small_dir, updates=[(5, {"status": "DONE"})], output=f"{out}/job")
    assert not os.path.exists(f"{out}/job")
    # The stored ledger has faults of its own, which do not stop a deletion.
    some = [r.uuid for r in read_table(spark, small_dir, "granule").limit(2).collect()]
    left = tj.delete_by_key_job(spark, small_dir, keys=some, output=f"{out}/granule")
    assert left.filter(F.col("uuid").isin(some)).count() == 0 and left.count() > 0


def test_refuse_violations_blocks_bad_batch(spark):
    bad = _granule(spark, [("a", None, None, None, None, False, 1, None, "SUCCESS")])
    with pytest.raises(ValueError):
        tb.refuse_violations({"granule": bad})
    good = _granule(spark, [("b", "t", None, None, None, False, 1, None, "SUCCESS")])
    tb.refuse_violations({"granule": good})


def test_delete_jobs_checks_references(spark, small_dir):
    with pytest.raises(ValueError):
        tj.delete_jobs_job(spark, small_dir, [1])
    job = read_table(spark, small_dir, "job")
    used = set()
    for name, column in (("granule", "downloader_job_id"), ("job_log", "job_id"), ("transfer_event", "job_id")):
        used |= {r[0] for r in read_table(spark, small_dir, name).select(column).distinct().collect()}
    free = [r.id for r in job.collect() if r.id not in used][:2]
    assert free
    remaining = tj.delete_jobs_job(spark, small_dir, free)
    assert remaining.count() == job.count() - len(free)


def _brute_force_upsert(tables_dir, table):
    rows = pq.read_table(os.path.join(tables_dir, f"{table}.parquet")).to_pylist()
    files = sorted((f for f in pq.read_table(os.path.join(tables_dir, "upsert_files.parquet")).to_pylist()
                    if f["target_table"] == table), key=lambda f: (f["uploaded_at"], f["file_name"]))
    types = {f.name: f.dataType.simpleString() for f in schemas.TABLES[table].fields}
    key = schemas.KEYS[table]

    def cast(col, v):
        t = types[col]
        if t == "string":
            return True, v
        if v == "":
            return True, None
        try:
            if t == "boolean":
                return (v.lower() in ("true", "false")), v.lower() == "true"
            if t in ("bigint", "int"):
                return True, int(v)
            if t == "timestamp_ntz":
                return True, dt.datetime.fromisoformat(v)
            if t == "date":
                return True, dt.date.fromisoformat(v)
        except ValueError:
            return False, None
        return False, None

    changes: dict = {}
    for f in files:
        header, records = parse_csv_document(f["content"])
        if key not in header or any(h not in types for h in header):
            continue
        parsed, ok = [], True
        for rec in records:
            vals = {}
            for h, v in zip(header, rec):
                good, value = cast(h, v)
                ok = ok and good
                vals[h] = value
            parsed.append(vals)
        if ok:
            for vals in parsed:
                changes.setdefault(vals[key], {}).update({k: v for k, v in vals.items() if k != key})
    known = {r[key] for r in rows}
    out = []
    for r in rows:
        row = dict(r)
        row.update(changes.get(r[key], {}))
        out.append(tuple(row[c] for c in types))
    for k, vals in changes.items():
        if k not in known:
            row = {c: None for c in types}
            row.update(schemas.DEFAULTS[table])
            row[key] = k
            row.update(vals)
            out.append(tuple(row[c] for c in types))
    return out


@pytest.mark.parametrize("table", ["job", "job_log"])
def test_csv_upsert_other_tables_brute_force(spark, table):
    from tests.conftest import data_root
    tables_dir = os.path.join(data_root(), "sf0.1")
    got = [tuple(r) for r in tj.csv_upsert_job(spark, tables_dir, table=table).collect()]
    assert sorted(got, key=repr) == sorted(_brute_force_upsert(tables_dir, table), key=repr)


def test_checksum_validation_effect(spark):
    from granary.operators.reports import apply_validation, validate_checksums
    payload = spark.createDataFrame([
        ("same", "/a", None, b"abc", "900150983cd24fb0d6963f7d28e17f72"),
        ("other", "/b", None, b"abc", "00000000000000000000000000000000"),
        ("none", "/c", None, b"abc", None)], schemas.PAYLOAD)
    outcome = dict(validate_checksums(payload).select("uuid", "outcome").collect())
    assert outcome == {"same": "validated", "other": "invalid", "none": "unchecked"}
    g = _granule(spark, [(u, "t", None, None, None, False, 1, None, "SUCCESS") for u in ("same", "other", "none")])
    after = {r.uuid: (r.validated, r.download_status) for r in
             apply_validation(g, validate_checksums(payload)).collect()}
    assert after == {"same": (True, "SUCCESS"), "other": (False, "INVALID"), "none": (False, "SUCCESS")}


def test_register_with_cap_zero_adds_nothing(spark, small_dir):
    assert tj.register_granules_job(spark, small_dir, max_downloads=0).count() == 0
    assert tj.register_granules_job(spark, small_dir, max_downloads=2).count() <= 2 * 16
