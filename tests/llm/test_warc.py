import base64
import gzip
import hashlib
import re
import zlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PythonException

from tallyhouse.llm import shard_files
from tallyhouse.llm.jobs import archive_pages
from tallyhouse.llm.warc import read_warc, write_warc
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, read_rows, table

SCHEMA = "page_id bigint, url string, html string"
# Synthetic pages: a third are duplicates, and one payload mimics a WARC record boundary.
HTML = [
    *EDGE_CASE_TEXTS,
    "\r\n\r\nWARC/1.1\r\n",
    generate_text(200_000, 0),
    *(generate_text(90, n) for n in range(60)),
]
PAGES = [
    (n, f"https://example.org/{n}", html) for n, html in enumerate(HTML + ["same"] * 40)
]


def expected_records(pages):
    first_id_by_payload = {}
    for page_id, _, html in sorted(pages):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), digest, *type_and_ref


def read_archives(directory):
    return {
        file.name: file.read_bytes()
        for file in sorted(Path(directory).glob("*.warc.gz"))
    }


def test_round_trip_restores_pages_from_deduplicated_payloads(
    spark, tmp_path, as_if_large
):
    write_warc(table(spark, PAGES, SCHEMA), str(tmp_path))
    rows = sorted(read_warc(spark, str(tmp_path)).collect())
    assert [row[:5] for row in rows] == list(expected_records(PAGES))
    payloads = {row.record_id: row.payload for row in rows}
    restored = [
        (r.url, payloads[r.refers_to_record or r.record_id].decode()) for r in rows
    ]
    assert restored == [(url, html or "") for _, url, html in PAGES]


def test_files_are_deterministic_sorted_rolled_by_size_and_match_manifest(
    spark, tmp_path
):
    pages_df = table(spark, PAGES[21:], SCHEMA)
    options = {"shards": 3, "file_bytes": 5000}
    manifest = write_warc(pages_df, str(tmp_path / "a"), **options).collect()
    write_warc(pages_df.repartition(7), str(tmp_path / "b"), **options)
    files = read_archives(tmp_path / "a")
    assert files == read_archives(tmp_path / "b")
    assert len(files) > 6 and max(map(len, files.values())) < 6500
    assert {row.file: row.sha256 for row in manifest} == {
        name: hashlib.sha256(content).hexdigest() for name, content in files.items()
    }
    text = gzip.decompress(b"".join(files.values()))
    assert [*map(int, re.findall(rb"\nWARC-Page-ID: (\d+)", text))] == [
        p[0] for p in PAGES[21:]
    ]
    first_member = zlib.decompressobj(31).decompress(next(iter(files.values())))
    assert first_member.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
    assert first_member.count(b"WARC-Type") == 1


def test_handles_nulls_duplicates_header_injection_and_column_name_collisions(
    spark, tmp_path
):
    # The CRLF in the URL simulates a header injection attempt.
    input_rows = [
        (None, None, "a"),
        (5, "", "a"),
        (5, "", "a"),
        (0, "x\r\nWARC-Type: é", None),
    ]
    pages_df = table(
        spark,
        [(*page, 1, 2) for page in input_rows],
        f"{SCHEMA}, payload int, content int",
    )
    write_warc(pages_df, str(tmp_path))
    rows = read_warc(spark, str(tmp_path)).collect()
    assert Counter((r.page_id, r.url, r.record_type, r.refers_to) for r in rows) == {
        (None, "about:blank", "revisit", 5): 1,
        (5, "about:blank", "response", None): 1,
        (5, "about:blank", "revisit", 5): 1,
        (0, "x%0D%0AWARC-Type:%20%C3%A9", "response", None): 1,
    }
    assert len({row.record_id for row in rows}) == 4


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert write_warc(table(spark, [], SCHEMA), str(tmp_path)).count() == 0
    assert read_warc(spark, str(tmp_path)).collect() == []


def test_write_is_unreadable_and_retryable_until_committed(
    spark, tmp_path, monkeypatch
):
    with monkeypatch.context() as patcher:
        patcher.setattr(shard_files, "commit", lambda *_: None)
        write_warc(table(spark, PAGES[30:40], SCHEMA), str(tmp_path), shards=2)
    assert read_archives(tmp_path)
    with pytest.raises(AnalysisException):
        read_warc(spark, str(tmp_path))
    pages_df = table(spark, PAGES[35:45], SCHEMA)
    write_warc(pages_df, str(tmp_path), shards=2)
    rows = read_warc(spark, str(tmp_path)).collect()
    assert sorted(row.page_id for row in rows) == list(range(35, 45))
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))


def test_failed_task_leaves_no_file_and_retry_is_idempotent(tmp_path):
    with shard_files.StagedFile(tmp_path.as_uri()) as unpublished_file:
        unpublished_file.write(b"half")
    for _ in range(2):
        with shard_files.StagedFile(tmp_path.as_uri()) as file:
            file.write(b"whole")
            entry = file.publish(0, 0, ".bin")
    assert [path.name for path in tmp_path.iterdir()] == [entry["file"]]


def test_read_fails_on_truncated_file(spark, tmp_path):
    write_warc(table(spark, PAGES[30:33], SCHEMA), str(tmp_path), shards=1)
    [file] = tmp_path.glob("*.warc.gz")
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(PythonException, match="size that the manifest lists"):
        read_warc(spark, str(tmp_path)).collect()


def test_archives_all_sample_pages(spark, sample_dir):
    pages = [tuple(page.values()) for page in read_rows(sample_dir, "pages")]
    rows = archive_pages(spark, sample_dir).collect()
    assert sorted(row[:5] for row in rows) == list(expected_records(pages))
