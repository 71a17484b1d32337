"""Archives: an exact round trip, whatever the size of the splits."""

from __future__ import annotations

import base64
import hashlib
from collections import Counter

import pytest

from sluice.llm import queries, warc


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_every_page_comes_back(spark, folder, request):
    tables = request.getfixturevalue(folder)
    pages = spark.read.parquet(f"{tables}/pages.parquet").collect()
    first = {}
    for p in pages:
        first[p.html or ""] = min(first.get(p.html or "", p.page_id), p.page_id)
    want = Counter()
    for p in pages:
        body, own = (p.html or "").encode(), first[p.html or ""] == p.page_id
        want[(p.page_id, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(),
              "response" if own else "revisit", None if own else first[p.html or ""])] += 1
    assert Counter(map(tuple, queries.archived_pages(spark, tables).collect())) == want


@pytest.mark.parametrize("split_bytes", [70, 1000, 1 << 20])
def test_splits_own_each_record_once(spark, split_bytes):
    inner = warc._MAGIC + b"WARC/1.1 not a record" + warc._MAGIC
    rows = [(1, "http://a/\nb", b"x" * 5000), (2, None, b"x" * 5000), (3, "u", b""), (4, "u", None), (5, "u", inner * 50),
            (6, "u", bytes(range(256)) * 9000), (None, "u", b"none")]
    records = spark.createDataFrame(rows, "id bigint, target_uri string, payload binary")
    files = warc.write_archives(warc.with_revisits(records), warc.archive_folder(spark), "urn:x:")
    back = {r.record_id: r for r in warc.read_archives(files, split_bytes).collect()}
    assert len(back) == len(rows)
    assert bytes(back["urn:x:6"].payload) == rows[5][2] and bytes(back["urn:x:5"].payload) == inner * 50
    assert (back["urn:x:2"].record_type, back["urn:x:2"].refers_to, back["urn:x:2"].payload_bytes) == ("revisit", "urn:x:1", 5000)
    assert back["urn:x:4"].refers_to == "urn:x:3" and back["urn:x:"].record_type == "response"
    assert warc.write_archives(warc.with_revisits(records.limit(0)), warc.archive_folder(spark), "").count() == 0
