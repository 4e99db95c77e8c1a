import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq

from tallyhouse.llm.jobs import shard_documents
from tallyhouse.llm.sharding import with_shards, write_shards
from tests.llm.corpus import read_rows, table

SCHEMA = "doc_id bigint, source string"


def assert_shards_balanced_and_contiguous(rows, num_shards):
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert set(slots) <= set(range(num_shards))
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    sizes = [len(slots[shard]) for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1


def test_shards_preserve_source_distribution_on_skewed_data(spark, as_if_large):
    sizes = {"hot": 1500, None: 400, "b": 301, "c": 77, "tiny": 3}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = with_shards(table(spark, enumerate(sources), SCHEMA), 7).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(sources)))
    assert_shards_balanced_and_contiguous(rows, 7)
    counts = Counter((row.shard, row.source) for row in rows)
    for source, size in sizes.items():
        assert all(abs(counts[shard, source] - size / 7) < 2.5 for shard in range(7))


def test_order_depends_on_seed_not_partitioning(spark):
    docs = table(spark, ((n, f"s{n % 3}") for n in range(90)), SCHEMA)
    baseline = sorted(with_shards(docs, 4).collect())
    assert sorted(with_shards(docs.repartition(5), 4).collect()) == baseline
    assert sorted(with_shards(docs, 4, seed=1).collect()) != baseline


def test_assigns_unique_slots_with_null_ids_duplicate_rows_and_column_collisions(spark):
    input_rows = [(None, None, "x", "y")] * 5 + [(1, "a", "x", "y")] * 4
    docs = table(spark, input_rows, f"{SCHEMA}, slot string, row_no string")
    rows = with_shards(docs, 20).collect()
    assert Counter((row.doc_id, row.row_no) for row in rows) == {
        (None, "y"): 5,
        (1, "y"): 4,
    }
    assert_shards_balanced_and_contiguous(rows, 20)


def test_empty_input_produces_no_shards(spark):
    assert with_shards(table(spark, [], SCHEMA), 3).collect() == []


def test_writes_shards_in_slot_order(spark, warehouse):
    docs = table(spark, ((n, f"s{n % 3}") for n in range(60)), SCHEMA)
    write_shards(with_shards(docs, 2), warehouse, "shards")
    parts = sorted(Path(warehouse.path("shards"), "shard=1").glob("*.parquet"))
    assert [n for part in parts for n in pq.read_table(part)["slot"].to_pylist()] == [
        *range(30)
    ]


def test_sample_data_sharding_preserves_all_documents(spark, sample_dir):
    rows = shard_documents(spark, sample_dir).collect()
    assert_shards_balanced_and_contiguous(rows, 40)
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_rows(sample_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
