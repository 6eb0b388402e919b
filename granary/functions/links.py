"""Service links, archive object keys and payload checksums, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base address of the catalogue's product service; callers pass their own.
DEFAULT_BASE_URL = "https://catalogue.invalid/odata/v1"


def product_link(uuid: str | Column = "uuid", base_url: str = DEFAULT_BASE_URL) -> Column:
    """``<base>/Products('<uuid>')/``, the uuid inserted exactly as stored."""
    uuid = F.col(uuid) if isinstance(uuid, str) else uuid
    return F.concat(F.lit(f"{base_url}/Products('"), uuid, F.lit("')/"))


def download_url(uuid: str | Column = "uuid", base_url: str = DEFAULT_BASE_URL) -> Column:
    """The payload link: the product link followed by ``$value``."""
    return F.concat(product_link(uuid, base_url), F.lit("$value"))


def checksum_url(uuid: str | Column = "uuid", base_url: str = DEFAULT_BASE_URL) -> Column:
    """The published-checksum link: the product link followed by the JSON checksum selection."""
    return F.concat(product_link(uuid, base_url), F.lit("?$format=json&$select=Checksum"))


def md5_upper(content: str | Column = "content") -> Column:
    """Upper-case hex MD5 of a binary column; null stays null."""
    content = F.col(content) if isinstance(content, str) else content
    return F.upper(F.md5(content))


def object_key(object_key_col: str | Column = "object_key",
               staged_path: str | Column = "staged_path") -> Column:
    """The given key, else the last '/'-separated part of the staged path."""
    key = F.col(object_key_col) if isinstance(object_key_col, str) else object_key_col
    path = F.col(staged_path) if isinstance(staged_path, str) else staged_path
    return F.coalesce(key, F.substring_index(path, "/", -1))


def object_location(key: Column, bucket: str | None) -> Column:
    """``<bucket>/<key>``, or null without a bucket."""
    if bucket is None:
        return F.lit(None).cast("string")
    return F.concat(F.lit(f"{bucket}/"), key)
