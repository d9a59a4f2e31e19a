"""Small edge-case corpora and brute-force reference implementations of the operators. All text is synthetic."""

import random
import re
from collections import Counter
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from footfall.llm.tokens import tokenizer_path
from tests.support import make_arrow_table

DOCUMENT_TYPES = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Ünï çödé text 漢字。 🙂🙂 é ́x ΟΔΟΣ İ  end \u0085 x",
    "a  b \n\n c,d.e's 'll 12,345 <|endoftext|>  <|endoftext|> \x00 z ",
]

# Column names that the operators use for intermediate values and output.
INTERNAL_COLUMN_NAMES = """
    row id key bytes size start length offset ids copy pool shard block score rank spans first last digest anchor
    family position target weight epoch copies mix stratum step kept words lines n_words good quality draw payload
    range refers_to token regex winner vector count uses _slice _salt _word _bits""".split()


def generate_text(seed, num_words, words_per_line=30):
    """Generate sentences of synthetic words. Texts from different seeds share no long substring."""
    rng = random.Random(seed)
    syllables = ["ta", "ko", "ri", "mé", "su", "lan", "e", "ver"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line]).capitalize() + "."
        for i in range(0, num_words, words_per_line)
    )


def replace_random_words(text, seed, num_replacements):
    """Replace randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


def junk(seed):
    """Generate low-quality text with one of four kinds of corruption."""
    text = generate_text(seed, 60)
    return [
        text.replace(" ", "### "),
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        " ".join(word for word in text.split()[:4] for _ in range(20)),
    ][seed % 4]


def documents(spark, texts, **columns):
    """Create a DataFrame of documents, numbered from 0 unless `doc_id` is given. Other columns default to null."""
    values = (
        dict.fromkeys(DOCUMENT_TYPES, [None] * len(texts))
        | {"doc_id": range(len(texts)), "text": texts}
        | columns
    )
    return spark.createDataFrame(pa.table(values, pa.schema(DOCUMENT_TYPES)))


def label_frame(spark, labels):
    return spark.createDataFrame(
        make_arrow_table(
            {"doc_id": pa.int64(), "quality": pa.int32()}, enumerate(labels)
        )
    )


def with_clashing_columns(df):
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in INTERNAL_COLUMN_NAMES
            if name not in df.columns
        }
    )


def make_dirty_input(df, key_col="doc_id"):
    """Shuffle the rows and add clashing columns, plus a duplicate and a null-key copy of every third row."""
    duplicates_df = df.where(f"{key_col} % 3 = 0")
    null_key_df = duplicates_df.withColumn(key_col, F.lit(None).cast("bigint"))
    return with_clashing_columns(
        duplicates_df.union(df).union(null_key_df).repartition(5)
    )


def load_texts(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def collect_sorted_rows(df, *sort_cols):
    """Collect the rows as tuples, sorted by `sort_cols` (default: the first column)."""
    table = df.toArrow().sort_by(
        [(name, "ascending") for name in sort_cols or df.columns[:1]]
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


@cache
def _tokenizer(name):
    return Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(name, text, end_id):
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


def id_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def brute_force_similarity_join(texts_by_id, shingle_size, threshold):
    """Return (doc ID, shingle count, connected component, degree) per document in the Jaccard similarity graph."""
    shingles = {}
    for doc_id, text in texts_by_id.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    min_jaccard = Fraction(str(threshold))
    adjacency = {
        doc_id: [
            other_id
            for other_id, b in shingles.items()
            if other_id != doc_id and a and len(a & b) >= min_jaccard * len(a | b)
        ]
        for doc_id, a in shingles.items()
    }
    components = {}
    for doc_id in sorted(shingles):
        stack = [doc_id]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = doc_id
                stack += adjacency[node]
    return [
        (doc_id, len(shingles[doc_id]), components[doc_id], len(adjacency[doc_id]))
        for doc_id in sorted(shingles)
    ]


def find_repeated_bytes(texts, ngram_size):
    """Yield each text's bytes and a mask of those covered by a byte n-gram that is duplicated in the corpus."""
    encoded = [(text or "").encode() for text in texts]
    ngram_counts = Counter(
        data[i : i + ngram_size]
        for data in encoded
        for i in range(len(data) - ngram_size + 1)
    )
    for data in encoded:
        mask = np.zeros(len(data), bool)
        for i in range(len(data) - ngram_size + 1):
            if ngram_counts[data[i : i + ngram_size]] > 1:
                mask[i : i + ngram_size] = True
        yield np.frombuffer(data, np.uint8), mask
