"""Small test corpora and pure Python reference implementations of the operators."""

import random
import re
import string
from pathlib import Path

from pyspark.sql.types import StructType

from fleetlife.llm.joins import HOT_KEY_ROWS
from fleetlife.llm.neighbours import BLOCK_COMPONENTS
from fleetlife.llm.tiles import BLOCK_SETS
from fleetlife.session import BROADCAST_ROWS
from tests.support import write_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Force the large-scale code paths on small tables: salted keys, many blocks, small batches and no broadcasts.
FORCE_DISTRIBUTED_CONF = {
    HOT_KEY_ROWS.key: "7",
    BLOCK_SETS.key: "9",
    BLOCK_COMPONENTS.key: "400",
    BROADCAST_ROWS.key: "0",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "23",
}

# Synthetic texts that are empty, contain unusual whitespace, are deliberately garbled or are very long.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS\n",
    "it's they'll I'M 'd ''s  'tis\t're a's's",
    "no break em\u0085next\x1cfile　wide   x",
    "ÉCOLE école İstanbul ß 中文字符 🙂🙂 é \x00 ١٢٣ ½",
    "a<|endoftext|>b <|endoftext|> <|endoftext|><|endoftext|>'s <|endof",
    "text|> trailing   ",
    "line\nline\n\n \nline\r\nline",
    "#*$%&|<> " * 30,
    "a" * 20_001,
    "so " * 5_000,
    " ".join(f"w{i % 9_973} the" for i in range(30_000)),
]


def split_words(text: str | None) -> list[str]:
    return re.findall("[^ \t\n\x0b\x0c\r]+", text or "")


def generate_words(rng: random.Random, n: int) -> list[str]:
    """Generate `n` words, mixing stop words with random two-syllable words."""
    syllables = [consonant + vowel for consonant in "bdfklmnprst" for vowel in "aeiou"]
    return [
        (
            rng.choice(["the", "of", "and"])
            if rng.random() < 0.25
            else "".join(rng.choices(syllables, k=2))
        )
        for _ in range(n)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    edited = list(words)
    for index in rng.sample(range(len(words)), n_edits):
        edited[index] = rng.choice(["x", "y", f"z{rng.random()}"])
    return edited


def brute_force_components(
    texts: dict[int, str | None], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    """Compare all pairs and return (doc ID, distinct shingle count, component ID, degree) for each document."""
    lowercase_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words((text or "").translate(lowercase_table))
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }

    def is_similar(left: set, right: set) -> bool:
        n_common = len(left & right)
        return n_common > 0 and 100 * n_common >= threshold_pct * (
            len(left) + len(right) - n_common
        )

    adjacency = {
        a: [b for b in shingles if a != b and is_similar(shingles[a], shingles[b])]
        for a in shingles
    }
    component_ids = {}
    for root in sorted(shingles):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = root
                stack += adjacency[doc_id]
    return [
        (doc_id, len(shingles[doc_id]), component_ids[doc_id], len(adjacency[doc_id]))
        for doc_id in sorted(shingles)
    ]


def write_corpus(
    output_dir: Path, extra_columns: tuple[str, ...] = (), **tables: list[tuple]
) -> str:
    """Write all corpus tables and return the directory. Omitted tables are empty; extra columns hold their own name."""
    schemas = {
        "documents": DOCUMENTS_SCHEMA,
        "labels": "doc_id long, toxic int",
        "pages": "page_id long, url string, html string",
        "embeddings": "vec_id long, embedding array<float>",
    }
    for name, ddl in schemas.items():
        schema = StructType.fromDDL(ddl)
        extras = tuple(column for column in extra_columns if column not in schema.names)
        for column in extras:
            schema.add(column, "string")
        write_rows(
            output_dir / f"{name}.parquet",
            schema,
            [row + extras for row in tables.get(name, [])],
        )
    return str(output_dir)
