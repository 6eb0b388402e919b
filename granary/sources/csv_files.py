"""Uploaded CSV files held as text in a table column, read into one row per field.

Spark's CSV reader works on files and cannot take quoted multi-line records from a column, so
Python's standard ``csv`` module finds the records inside ``mapInPandas``. A large file is first cut into
parts at the ends of records; the parts are dealt out, so several tasks parse one file.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from granary.session import ship_to_executors

csv.field_size_limit(2**31 - 1)  # a field may be as long as a column value

CELL_SCHEMA = "file_name string, row_number int, column string, value string"
PART_SCHEMA = "file_name string, header array<string>, first int, content string"
PART_LETTERS = 8_000_000  # text of one file that a task parses at a time
FRAME_CELLS = 200_000  # cells handed back to Spark at a time


def _records(text: str) -> Iterator[tuple[list[str], int]]:
    """Each record that is not blank, and the place in ``text`` where it ends."""
    # The csv module ends records at a lone CR too, so such a CR is replaced while the text is parsed.
    lone = re.search(r"\r(?!\n)", text) is not None
    stand_in = next(c for c in map(chr, range(0xE000, 0xF8FF)) if c not in text) if lone else ""
    marked = re.sub(r"\r(?!\n)", stand_in, text) if lone else text
    end = 0

    def lines() -> Iterator[str]:
        nonlocal end
        for line in io.StringIO(marked, newline=""):
            end += len(line)
            yield line

    for record in csv.reader(lines()):  # takes only the lines of the record that it returns
        if record:
            yield [field.replace(stand_in, "\r") for field in record] if lone else record, end


def parse_csv_document(text: str) -> tuple[list[str], list[list[str]]]:
    """Header and data records of one CSV document (RFC 4180 quoting, LF or CRLF line ends).

    A leading byte-order mark is dropped. Blank lines between records are skipped. A record
    shorter than the header gets '' for the missing fields; a longer one keeps its surplus fields.
    """
    records = [record for record, _ in _records(text.removeprefix("\ufeff"))]
    if not records:
        return [], []
    header, data = records[0], records[1:]
    return header, [_filled(record, len(header)) for record in data]


def _filled(record: list[str], width: int) -> list[str]:
    return record + [""] * (width - len(record))


def split_document(text: str, letters: int = PART_LETTERS) -> Iterator[tuple[list[str], int, str]]:
    """A CSV document in parts of about ``letters`` characters that end where a record ends.

    Each part comes with the document's header and the number of its first data record. A document with a
    header only is one empty part; one without any record has no part.
    """
    text = text.removeprefix("\ufeff")
    records = _records(text)
    header, begin = next(records, (None, 0))
    if header is None:
        return
    first = 1
    if len(text) > letters:
        for number, (_, end) in enumerate(records, 1):
            if end - begin >= letters:
                yield header, first, text[begin:end]
                begin, first = end, number + 1
    if begin < len(text) or first == 1:
        yield header, first, text[begin:]


def _parts(batches: Iterable[pd.DataFrame], letters: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for name, text in zip(batch["file_name"], batch["content"]):
            if text is not None:
                for part in split_document(text, letters):
                    yield pd.DataFrame([(name, *part)], columns=["file_name", "header", "first", "content"])


def _cells(batches: Iterable[pd.DataFrame], whole: bool) -> Iterator[pd.DataFrame]:
    cells = []
    frame = lambda: pd.DataFrame(cells, columns=["file_name", "row_number", "column", "value"]).astype({"row_number": "int32"})
    for batch in batches:
        for name, header, first, text in batch.itertuples(index=False):
            header = list(header)
            if whole and first == 1:
                cells += [(name, 0, column, column) for column in header]
            for number, (record, _) in enumerate(_records(text), first):
                surplus = [None] * (len(record) - len(header)) if whole else []
                cells += [(name, number, column, value) for column, value in zip(header + surplus, _filled(record, len(header)))]
                if len(cells) >= FRAME_CELLS:
                    yield frame()
                    cells = []
    if cells:
        yield frame()


def csv_cells(files: DataFrame, whole: bool = False, part_letters: int = PART_LETTERS) -> DataFrame:
    """One row per (file, data record, header column): the field text exactly, '' when empty.

    With ``whole``, the header comes as record 0, and fields beyond it as cells without a column.
    Files longer than ``part_letters`` are parsed in parts by several tasks.
    """
    ship_to_executors(files.sparkSession)
    parts = files.select("file_name", "content").mapInPandas(lambda batches: _parts(batches, part_letters), PART_SCHEMA)
    return parts.repartition("file_name", "first").mapInPandas(lambda batches: _cells(batches, whole), CELL_SCHEMA)


def csv_scan_job(spark, tables_dir: str) -> DataFrame:
    """Every uploaded CSV file under ``tables_dir`` read into one row per field."""
    from granary.sources.tables import read_table
    return csv_cells(read_table(spark, tables_dir, "upsert_files"))
