"""Snapshot folders with damaged files."""

import json
import os

import pytest

from listing_risk.sources.quarantine import load_snapshots, read_loaded

# made-up records; the second has an inner quote and a missing field
RECORDS = [{"price_str": "$1", "address": "1 A St", "fsa": "ON", "description_text": "Café", "ingested_at": "2026-01-01T00:00:00"}, {"address": '2 "B" St'}]
WHOLE = json.dumps(RECORDS, ensure_ascii=False).encode()
FILES = {
    "listing_raw_20260101_0000.json": (WHOLE, 2),
    "listing_raw_20260101_0000 (1).json": (WHOLE, 2),
    "nothing.json": (b"[]", 0),
    # deliberately corrupted
    "half.json": (WHOLE[: len(WHOLE) // 2], None),
    "tail.json": (WHOLE + b"]", None),
    "object.json": (b'{"address": "3 C St"}', None),
    "numbers.json": (b"[1, 2]", None),
    "empty.json": (b"", None),
    "bytes.json": (b'[{"address": "\xff"}]', None),
}


@pytest.fixture()
def folder(scratch):
    os.mkdir(f"{scratch}/bronze")
    for name, (content, _) in FILES.items():
        with open(f"{scratch}/bronze/{name}", "wb") as out:
            out.write(content)
    return f"{scratch}/bronze"


def test_whole_files_are_loaded_and_damaged_ones_set_aside(spark, scratch, folder):
    report = load_snapshots(spark, folder, f"{scratch}/records", f"{scratch}/quarantine")
    assert {tuple(r) for r in report.collect()} == {(name, records is None, records or 0) for name, (_, records) in FILES.items()}
    loaded = [(r.file_name, r.address, r.description_text) for r in read_loaded(spark, f"{scratch}/records").collect()]
    assert sorted(loaded, key=str) == sorted(
        [(name, r["address"], r.get("description_text")) for name, (_, records) in FILES.items() if records for r in RECORDS], key=str
    )
    damaged = {name for name, (_, records) in FILES.items() if records is None}
    assert set(os.listdir(f"{scratch}/quarantine")) == damaged
    for name in damaged:
        with open(f"{scratch}/quarantine/{name}", "rb") as file:
            assert file.read() == FILES[name][0]


def test_without_quarantine_a_damaged_file_is_an_error(spark, scratch, folder):
    with pytest.raises(ValueError, match="bytes.json"):
        load_snapshots(spark, folder, f"{scratch}/records")
