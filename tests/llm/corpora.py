"""Small test corpora and helpers. All texts are synthetic."""

import os
import random
import re

import pyarrow.parquet as pq

from tests.support import create_df, get_test_data_dir

DOCS_SCHEMA = "doc_id BIGINT, text STRING"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "two words",
    "Two  WORDS\n",
    "nul\x00inside and a no break  space, an ideographic　 one  and\x85 more\x1c",
    "ÉTÉ été İstanbul ΟΔΟΣ straße 日本語のテキスト 😀😀 \U0010ffff",
    "it's <|endoftext|> they'll<|startoftext|>go  \n\n 12345 ...",
    "x" * 70_000,
    "la " * 3_000,
    "same line\nsame line\r\nsame line\n\n \n \nsame line",
]

# Names that collide with the operators' internal or output columns.
CLASHING_NAMES = """
    key size row range word bits n_copies copy count group kept n_words repeat stays digest shingles
    rate score text_sha256 _salt _hash
""".split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, n_words: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1), 20)
    return words


def assign_doc_ids(
    texts: list[str | None], seed: int = 0
) -> list[tuple[int, str | None]]:
    """Pair the texts with a shuffled mix of negative, consecutive and sparse IDs."""
    rng = random.Random(seed)
    doc_ids = [*range(-5, len(texts) // 2), *(rng.randrange(1 << 62) for _ in texts)][
        : len(texts)
    ]
    rng.shuffle(doc_ids)
    return list(zip(doc_ids, texts, strict=True))


def docs_frame(spark, rows, n_partitions: int = 3):
    return create_df(spark, rows, DOCS_SCHEMA).repartition(n_partitions)


def with_clashing_columns(docs_df):
    return docs_df.selectExpr(
        "*", *[f"'own {name}' AS `{name}`" for name in CLASHING_NAMES]
    )


def load_fixture_rows(table: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(
        os.path.join(get_test_data_dir(scale), f"{table}.parquet")
    ).to_pylist()


def load_fixture_texts(scale: str = "sf0.001") -> list[tuple[int, str | None]]:
    return [
        (row["doc_id"], row["text"]) for row in load_fixture_rows("documents", scale)
    ]
