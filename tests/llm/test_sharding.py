"""Test that shards are balanced, ordered key ranges with contiguous slot numbers."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from redletter.llm import queries
from redletter.llm.sharding import Sharding, assign_shards, write_shards
from tests.llm.corpora import load_fixture_texts
from tests.support import bag, create_df, get_test_data_dir

RECORDS_SCHEMA = "doc_id BIGINT, url STRING, size BIGINT, range STRING, shard STRING"


def assert_valid_sharding(rows, n_shards):
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        shard_sizes[row.shard] += max(row.size or 1, 1)
        slots_by_shard[row.shard].append(row.slot)
    assert set(shard_sizes) <= set(range(n_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    mean_size = shard_sizes.total() / n_shards
    tolerance = max(0.02 * mean_size, *(row.size or 1 for row in rows))
    assert all(
        abs(shard_sizes[shard] - mean_size) <= tolerance for shard in range(n_shards)
    )


def test_splits_hot_key_across_shards_but_not_small_groups(spark):
    rng = random.Random(6)
    other_urls = [None, "", *map(str, range(900))]
    urls = ["hot" if n % 3 == 0 else rng.choice(other_urls) for n in range(6000)]
    rows = [(n, url, rng.randint(1, 200), "own", "old") for n, url in enumerate(urls)]
    rows += [(None, "7", None, None, None), (1, "é", -4, None, None), rows[1], rows[1]]
    records_df = create_df(spark, rows, RECORDS_SCHEMA).repartition(3)
    sharded_df = assign_shards(
        records_df, Sharding(12, "url", "size", max_range_bytes=9000)
    )
    assert bag(sharded_df.drop("shard", "slot")) == bag(records_df.drop("shard"))

    sharded_rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    assert_valid_sharding(sharded_rows, 12)
    sort_keys = [
        (row.url is not None, row.url or "", row.doc_id or -1) for row in sharded_rows
    ]
    assert sort_keys == sorted(sort_keys)
    shards_per_url = Counter(
        url for url, _ in {(row.url, row.shard) for row in sharded_rows}
    )
    assert shards_per_url.pop("hot") >= 4
    split_urls = [url for url, n_shards in shards_per_url.items() if n_shards > 1]
    assert all(
        sum(row.size or 1 for row in sharded_rows if row.url == url) > 1000
        for url in split_urls
    )


@pytest.mark.parametrize(
    "sizes", [[], [5], [1, 10**12, 1, 1]], ids=["none", "one", "giant"]
)
def test_handles_fewer_records_than_shards(spark, sizes):
    records_df = create_df(
        spark,
        [(n, "same", size, None, None) for n, size in enumerate(sizes)],
        RECORDS_SCHEMA,
    )
    sharded_rows = assign_shards(records_df, Sharding(40, "url", "size")).collect()
    assert len(sharded_rows) == len(sizes)
    if sharded_rows:
        assert_valid_sharding(sharded_rows, 40)


def test_write_shards_partitions_output_by_shard(spark, tmp_path):
    records_df = spark.range(100).selectExpr("id AS doc_id", "-id AS key", "10 AS size")
    write_shards(records_df, Sharding(4, "key", "size"), str(tmp_path / "out"))
    first_shard_df = spark.read.parquet(str(tmp_path / "out" / "shard=0")).orderBy(
        "slot"
    )
    assert [row.doc_id for row in first_shard_df.collect()] == list(range(99, 74, -1))


def test_query_assigns_every_document_to_a_shard(spark):
    sharded_rows = queries.balanced_shards(spark, get_test_data_dir("sf0.01")).collect()
    assert_valid_sharding(sharded_rows, 40)
    encoded_docs = [
        (doc_id, (text or "").encode()) for doc_id, text in load_fixture_texts("sf0.01")
    ]
    assert {(*row[:4], row.grown_shard) for row in sharded_rows} == {
        (doc_id, len(data) + 16, zlib.crc32(data), "bytes", None)
        for doc_id, data in encoded_docs
    }


def test_query_reads_from_shard_files_containing_document_text(spark):
    result_df = queries.balanced_shards(spark, get_test_data_dir("sf0.001"))
    stored_df = spark.read.parquet(*result_df.inputFiles()).selectExpr(
        "*", "int(regexp_extract(_metadata.file_path, '/shard=([0-9]+)/')) AS folder"
    )
    assert Counter(map(tuple, stored_df.select("doc_id", "text").collect())) == Counter(
        map(tuple, load_fixture_texts("sf0.001"))
    )
    assignments_df = stored_df.selectExpr("doc_id", "folder AS shard", "slot")
    assert bag(assignments_df) == bag(result_df.select("doc_id", "shard", "slot"))
