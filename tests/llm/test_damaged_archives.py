"""One damaged byte costs one record of an archive, whatever its size."""

from __future__ import annotations

import gzip
import random
from pathlib import Path

from roadlens.llm import warc


def test_one_damaged_byte_costs_one_record(spark, tmp_path):
    draw = random.Random(1)
    pages = [(i, f"http://{i}.example", "".join(draw.choices("abcdefgh <>", k=900))) for i in range(60)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), str(tmp_path / "archive"))
    found = 0
    for file in Path(tmp_path / "archive").glob("*.gz"):
        data = file.read_bytes()
        assert gzip.decompress(data).count(b"WARC-Record-ID") == sum(r[2] is None for r in warc.salvage(data))
        # damaged on purpose
        torn = data[:len(data) // 2] + bytes([data[len(data) // 2] ^ 255]) + data[len(data) // 2 + 1:]
        lost = sum(r[2] is None for r in warc.salvage(data)) - sum(r[2] is None for r in warc.salvage(torn))
        assert lost <= 1
        found += sum(r[2] is None for r in warc.salvage(data))
    assert found == 60


def test_records_before_the_damage_come_back():
    draw = random.Random(2)
    body = lambda: "".join(draw.choices("abcdefgh", k=900))
    # records made up for the test, in a single member that is damaged on purpose
    data = gzip.compress("".join(f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <{i}>\r\nContent-Length: 900\r\n\r\n{body()}\r\n\r\n"
                                 for i in range(60)).encode())
    at = len(data) * 3 // 4
    rows = list(warc.salvage(data[:at] + bytes(64) + data[at + 64:]))
    assert [r[3] for r in rows if r[2] is None][:40] == [f"<{i}>" for i in range(40)]


def test_large_records_end_their_member():
    record = "x" * (1 << 24)
    assert gzip.decompress(warc._packed(record) + b"\0") == record.encode() + b"\r\n"
