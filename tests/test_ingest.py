"""Continuous ingestion from search pages, with failed downloads, crashes and restarts. Pages and files are made up."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import tempfile

import pytest

from granary import schemas
from granary.session import as_uri
from granary.streaming import ingest
from granary.streaming.runner import table_stream

NOW = dt.datetime(2025, 5, 1)


def _entry(uuid, title=None, tile="T33UUP"):
    return {"id": uuid, "title": title or uuid, "date": [{"name": "ingestiondate", "content": "2025-04-30T10:00:00Z"}],
            "str": [{"name": "filename", "content": f"S2A_{tile}_x.SAFE"}]}


class Setting:
    """A landing folder for pages, a product service made of files, and the state of one stream."""

    def __init__(self, spark):
        self.spark, self.landing = spark, tempfile.mkdtemp(prefix="granary-pages-")
        self.service, self.archive, self.root = (tempfile.mkdtemp(prefix=f"granary-{n}-") for n in ("service", "archive", "ingest"))
        self.files = 0

    def save_page(self, *entries, level="Level-1C", status=200):
        self.files += 1
        body = json.dumps({"feed": {"opensearch:totalResults": str(len(entries)), "entry": list(entries)}})
        row = (f"s{self.files}", "Sentinel-2", level, NOW, NOW, 0, 100, NOW + dt.timedelta(minutes=self.files), status, body)
        self.spark.createDataFrame([row], schemas.FEED_PAGES).coalesce(1).write.parquet(f"{self.landing}/feed_pages-{self.files}.parquet")

    def serve(self, uuid, content):
        os.makedirs(f"{self.service}/Products('{uuid}')", exist_ok=True)
        with open(f"{self.service}/Products('{uuid}')/$value", "w") as file:
            file.write(content)

    def run(self, granule):
        ingest.ingest_stream(self.spark, table_stream(self.spark, self.landing, "feed_pages", 1), granule, as_uri(self.root),
                             as_uri(self.archive), "eu", 7, as_uri(self.service), partitions=2, retries=1)

    def ledger(self):
        return {r.uuid: (r.download_status, r.checksum, r.downloader_job_id) for r in ingest.read_ledger(self.spark, as_uri(self.root)).collect()}

    def ingested(self):
        return {r.uuid: (r.title, r.reason, r.checksum, r.s3_location) for r in ingest.read_ingested(self.spark, as_uri(self.root)).collect()}


def _md5(text):
    return hashlib.md5(text.encode()).hexdigest().upper()


@pytest.fixture
def setting(spark):
    return Setting(spark)


@pytest.fixture
def granule(spark):
    row = lambda uuid, status: (uuid, uuid, None, None, None, False, 1, None, status)
    return spark.createDataFrame([row("done", "SUCCESS"), row("failed", "ERROR"), row("other", "SUCCESS")], schemas.GRANULE)


def test_pages_are_ingested_once_and_failures_tried_again(spark, setting, granule):
    for uuid in ("new", "failed", "done", "polar", "processed"):
        setting.serve(uuid, uuid)
    setting.save_page(_entry("new", "first title"), _entry("failed"), _entry("done"), _entry("polar", tile="T01CAA"), _entry("missing"))
    setting.save_page(_entry("processed"), level="Level-2A")
    setting.save_page(_entry("unseen"), status=502)
    setting.run(granule)
    stored = {"new": ("first title", "new", _md5("new"), "eu/new.zip"), "failed": ("failed", "retry", _md5("failed"), "eu/failed.zip")}
    assert setting.ingested() == {**stored, "missing": ("missing", "new", None, None)}
    assert setting.ledger() == {"done": ("SUCCESS", None, 1), "other": ("SUCCESS", None, 1), "failed": ("SUCCESS", _md5("failed"), 1),
                                "new": ("SUCCESS", _md5("new"), 7), "missing": ("ERROR", None, 7)}
    assert [r.reason for r in spark.read.parquet(f"{setting.root}/quarantine").collect()] == ["http status 502"]
    assert sorted(os.listdir(setting.archive)) == ["failed.zip", "new.zip"]

    setting.serve("new", "changed since")  # would show if it were downloaded again
    setting.serve("missing", "there now")
    setting.save_page(_entry("new", "second title"), _entry("missing"))
    setting.run(granule)
    assert setting.ingested() == {**stored, "missing": ("missing", "new", _md5("there now"), "eu/missing.zip")}
    assert setting.ledger()["missing"] == ("SUCCESS", _md5("there now"), 7)


def test_a_crash_after_the_downloads_repeats_none_of_them(setting, granule, monkeypatch):
    setting.serve("new", "as first fetched")
    setting.save_page(_entry("new"))

    def crash(*_):
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patched:
        patched.setattr(ingest.lc, "apply_transfers", crash)
        with pytest.raises(Exception, match="made-up crash"):
            setting.run(granule)
    assert setting.ledger()["new"] == ("NOT_STARTED", None, 7)  # registered before its download
    setting.serve("new", "changed since")
    setting.run(granule)
    assert setting.ledger()["new"] == ("SUCCESS", _md5("as first fetched"), 7)
    assert setting.ingested()["new"][2] == _md5("as first fetched")
