"""Exact deduplication using an extendible hash index on shared storage.

Two texts are duplicates if they are byte-identical after collapsing each run of whitespace to one
space. Null texts are treated as empty. Hashes only select candidates for comparison and never
establish equality. Only DataFrame functions are used.

``<path>/members`` stores the hash key of every row, and ``<path>/directory`` maps keys to buckets.
``<path>/chains`` stores the collision chains: one file per bucket and one row per distinct text.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    row_number,
    sequence,
    sha2,
    spark_partition_id,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
)

from redletter.functions.planning import with_pushdown_barrier
from redletter.llm.columns import collapse_whitespace, text_or_empty
from redletter.llm.directory import Directory, build_hash_directory, key_prefix
from redletter.llm.id_filter import split_by_ids
from redletter.operators.skew import with_group_aggregates
from redletter.sources import files
from redletter.sources.scratch import materialise, new_scratch_folder, scratch_scope

BUCKET_BYTES = 1 << 27

_ENTRY_BYTES = 32
_N_SALTS = 256


class TextIndex:
    """A hash index over ``docs``, stored at ``path``. It holds row references, not texts."""

    def __init__(self, docs: DataFrame, path: str):
        self._docs = docs
        self.members = docs.sparkSession.read.parquet(files.join(path, "members"))
        self.directory = docs.sparkSession.read.parquet(files.join(path, "directory"))
        self.chains = docs.sparkSession.read.parquet(files.join(path, "chains"))

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str,
        bucket_bytes: int = BUCKET_BYTES,
        key_bits: int = 64,
    ) -> "TextIndex":
        """Build an index over all rows of ``docs``.

        Args:
            docs: A DataFrame with ``doc_id`` and ``text`` columns.
            path: A folder accessible to all executors. It must not already contain an index.
            bucket_bytes: Target maximum input size of each bucket's task. Buckets are made
                smaller if there would otherwise be fewer buckets than shuffle partitions.
            key_bits: Number of hash bits to use. Fewer bits give longer collision chains but the
                same results.
        """
        members_path = files.join(path, "members")
        entries = _with_hash_key(docs, key_bits).select(
            "doc_id", "key", _text_digest(), octet_length("text").alias("n_bytes")
        )
        with scratch_scope():
            entries = materialise(entries, "keys").withColumn("key_bits", lit(key_bits))
            rows_per_key = count("doc_id").alias("n_sharing")
            with_group_aggregates(
                entries, ["key"], [rows_per_key], ["doc_id"]
            ).write.parquet(members_path)
        members = docs.sparkSession.read.parquet(members_path).filter(
            col("doc_id").isNotNull()
        )

        directory = _build_balanced_directory(members, bucket_bytes)
        directory.as_table(docs.sparkSession).write.parquet(
            files.join(path, "directory")
        )
        slots = docs.sparkSession.read.parquet(files.join(path, "directory"))
        bucketed = _with_buckets(
            _pre_aggregate_duplicates(docs, members, key_bits), slots, directory.depth
        )
        partitioned = bucketed.repartitionById(directory.buckets()[-1] + 1, "bucket")
        _build_collision_chains(partitioned).write.parquet(files.join(path, "chains"))
        return cls(docs, path)

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per row.

        Each duplicate group keeps the row with the smallest id, once even if that row is repeated.
        A row with a null id cannot be referenced, so it forms its own group and is kept.
        """
        columns = ["doc_id", "keep_id", "group_size", "text_sha256"]
        rows_with_id = self.members.filter(col("doc_id").isNotNull())

        # A chain length of 1 means the build already verified that the key's texts are identical.
        all_salts = explode(sequence(lit(0), _n_chunks("group_size") - 1))
        replicated = self.chains.filter(col("chain_length") == 1).withColumn(
            "piece", all_salts
        )
        salted = rows_with_id.withColumn(
            "piece", pmod(xxhash64("doc_id"), _n_chunks("n_sharing"))
        )
        matched = salted.join(replicated, ["key", "piece"]).select(columns)

        collisions = self.chains.filter(col("chain_length") > 1)
        if not collisions.isEmpty():
            candidates = rows_with_id.join(collisions, "key", "left_semi")
            resolved = self._walk(
                _get_candidate_texts(self._docs, candidates, self._key_bits), collisions
            )
            matched = matched.union(
                resolved.select("*", _text_digest()).select(columns)
            )

        row_num = row_number().over(
            Window.partitionBy("doc_id", "text_sha256").orderBy("keep_id")
        )
        flagged = matched.withColumn(
            "kept", (col("doc_id") == col("keep_id")) & (row_num == 1)
        )
        rows_without_id = self.members.filter(col("doc_id").isNull()).withColumns(
            {"keep_id": col("doc_id"), "group_size": lit(1), "kept": lit(True)}
        )
        columns.insert(-1, "kept")
        return flagged.select(columns).union(rows_without_id.select(columns))

    def matches(self, query_docs: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and matching ``keep_id`` of each query row whose text is indexed."""
        probes = _with_hash_key(query_docs, self._key_bits)
        keys = materialise(probes.select("key").distinct(), "keys")
        chains = materialise(self.chains_under(keys), "chains")
        return self._walk(probes, chains).select("doc_id", "keep_id")

    def chains_under(self, keys: DataFrame) -> DataFrame:
        """Return the chain entries for each ``key``, reading only the buckets the keys map to."""
        depth = self.directory.agg(F.max("local_depth")).first()[0]
        buckets = (
            _with_buckets(keys, self.directory, depth)
            .select("bucket")
            .distinct()
            .collect()
        )
        bucket_ids = (
            ", ".join(str(bucket_id) for (bucket_id,) in sorted(buckets)) or "NULL"
        )
        return self.chains.filter(f"bucket IN ({bucket_ids})").join(
            keys, "key", "left_semi"
        )

    @cached_property
    def _key_bits(self) -> int:
        member = self.members.select("key_bits").first()
        return member.key_bits if member else 64

    def _walk(self, probes: DataFrame, chains: DataFrame) -> DataFrame:
        """Return the probes whose text exactly matches an entry in their key's collision chain."""
        entries = chains.select("key", col("keep_id").alias("doc_id"), "group_size")
        texts = _get_candidate_texts(self._docs, entries, self._key_bits).join(
            entries, ["doc_id", "key"]
        )
        indexed_texts = texts.groupBy("key", "text").agg(
            F.min("doc_id").alias("keep_id"),
            min_by("group_size", "doc_id").alias("group_size"),
        )
        # Materialise this side so that AQE can split skewed probe partitions.
        return probes.join(materialise(indexed_texts, "chain-texts"), ["key", "text"])


def find_copies(docs: DataFrame) -> DataFrame:
    """Build a scratch index and return ``TextIndex.groups``. Empty input yields no rows."""
    return TextIndex.build(
        docs, new_scratch_folder(docs.sparkSession, "text-index")
    ).groups()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_copies`` marks as kept, with their original columns."""
    keep_flags = (
        find_copies(docs)
        .groupBy("doc_id", "text_sha256")
        .agg(bool_or("kept").alias("one_stays"), bool_and("kept").alias("all_stay"))
    )
    duplicates = materialise(keep_flags.filter(~col("all_stay")), "copies")
    candidates, unaffected = split_by_ids(docs, duplicates)

    digest = sha2(collapse_whitespace(text_or_empty()), 256).alias("text_sha256")
    dedup_keys = ["doc_id", "text_sha256"]
    rows = candidates.select(
        col("doc_id").cast("bigint"), digest, struct("*").alias("row")
    )
    retained = rows.join(duplicates, dedup_keys, "left").filter(
        coalesce("one_stays", lit(True))
    )
    # Sort by content only for repeated rows, to avoid doubling the size of every other row.
    window = Window.partitionBy(dedup_keys).orderBy(
        when(col("one_stays"), to_json("row"))
    )
    ranked = retained.withColumn("repeat", row_number().over(window))
    return unaffected.union(ranked.filter(col("repeat") == 1).select("row.*"))


def _with_buckets(df: DataFrame, slots: DataFrame, depth: int) -> DataFrame:
    """Look up the bucket of each ``key`` in the broadcast directory (at most a million slots)."""
    return df.join(broadcast(slots), key_prefix(depth) == col("slot"))


def _build_balanced_directory(members: DataFrame, bucket_bytes: int) -> Directory:
    """Build a directory that balances bucket sizes, counting keys and the texts of shared keys."""
    rows_per_key = col("n_sharing")
    row_bytes = _ENTRY_BYTES + when(rows_per_key > 1, col("n_bytes")).otherwise(0)
    key_load = least(rows_per_key, lit(_N_SALTS)) * row_bytes
    total_bytes = members.agg(F.sum(key_load / rows_per_key)).first()[0] or 0
    n_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    capacity = min(bucket_bytes, total_bytes / n_partitions)
    # Splitting a bucket cannot spread a single hot key, so cap each key's load.
    load = least(key_load, lit(capacity / 3)) / rows_per_key
    return build_hash_directory(members.select("key", load.alias("load")), capacity)


def _pre_aggregate_duplicates(
    docs: DataFrame, members: DataFrame, key_bits: int
) -> DataFrame:
    """Partially aggregate duplicate texts to reduce the rows shuffled to each bucket."""
    singletons = members.filter(col("n_sharing") == 1).select(
        "key", col("doc_id").alias("keep_id"), col("n_sharing").alias("group_size")
    )
    candidates = _get_candidate_texts(
        docs, members.filter(col("n_sharing") > 1), key_bits
    )
    salted = candidates.withColumn("salt", spark_partition_id() % _N_SALTS)
    partial_counts = salted.groupBy("key", "salt", "text").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    return partial_counts.drop("salt").unionByName(singletons, allowMissingColumns=True)


def _build_collision_chains(partitioned: DataFrame) -> DataFrame:
    """Build one chain entry per distinct key and text, within each bucket's partition."""
    entries = partitioned.groupBy("bucket", "key", "text").agg(
        F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
    chain_window = Window.partitionBy("bucket", "key")
    return entries.drop("text").withColumns(
        {
            "link": row_number().over(chain_window.orderBy("keep_id")),
            "chain_length": count("*").over(chain_window),
        }
    )


def _get_candidate_texts(
    docs: DataFrame, members: DataFrame, key_bits: int
) -> DataFrame:
    candidates, _ = split_by_ids(docs.select("doc_id", "text"), members)
    return _with_hash_key(candidates, key_bits).join(
        members, ["doc_id", "key"], "left_semi"
    )


def _with_hash_key(docs: DataFrame, key_bits: int) -> DataFrame:
    text = with_pushdown_barrier(collapse_whitespace(text_or_empty()))
    key = xxhash64("text").bitwiseAND(-1 << (64 - key_bits))
    return docs.select(col("doc_id").cast("bigint"), text.alias("text")).withColumn(
        "key", key
    )


def _text_digest() -> Column:
    return sha2("text", 256).alias("text_sha256")


def _n_chunks(size_col: str) -> Column:
    """Return the number of join salts for a group, balancing replication against rows per salt."""
    return ceil(sqrt(size_col) / 2)
