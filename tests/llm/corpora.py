"""Small test corpora. All text is synthetic."""

import os
import random
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SYLLABLES = "ba ko mi ru sa ten vo lé ül ña dor gi".split()

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """
    attributes block component_id copy_no edits fingerprint hash is_null item keeper label license
    n_removed n_tokens offset part place row score spans start text_hash toxic a.b
""".split()


def generate_text(seed, num_words):
    """Generate random words in lines of varying length, deterministically for a given seed."""
    rng = random.Random(seed)
    parts = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        + rng.choice(" " * 9 + "\n")
        for _ in range(num_words)
    )
    return "".join(parts).strip()


def edge_case_rows():
    """Return (id, text) rows with nulls, blanks, long runs and duplicate texts, spans and ids."""
    passage = generate_text("passage", 70)
    long_text = generate_text("long", 20_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "word"),
        (5, "Two WORDS"),
        (None, generate_text("nameless", 40)),
        (-(2**63), generate_text(6, 30) + " " + passage),
        (2**63 - 1, passage + " " + generate_text(7, 30)),
        (
            8,
            generate_text(8, 20)
            + "\t"
            + passage
            + "\r\n"
            + generate_text(9, 20)
            + " "
            + passage,
        ),
        (10, generate_text(10, 150)),
        (11, generate_text(10, 150)),
        (12, generate_text(10, 150).replace(" ", "  ", 3) + " more"),
        (13, generate_text(13, 60)),
        (13, generate_text(13, 60)),
        (14, generate_text(14, 40)),
        (14, generate_text(15, 40)),
        (16, long_text),
        (17, generate_text(17, 10) + " " + long_text[-900:]),
        (18, "a" * 3000),
        (19, "ab " * 700),
        (20, "日本語のテキスト 😀 a  b   c\x00d <|endoftext|> it's  \n\n" * 12),
    ]


def normalize_rows(rows):
    """Drop rows with null ids, replace null text with an empty string, and sort by id and text."""
    return sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)


def documents(spark, rows):
    """Create a (doc_id, text) DataFrame that also has all ``CONFLICTING_COLUMN_NAMES``."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return with_conflicting_columns(spark.createDataFrame(table).coalesce(2))


def with_conflicting_columns(df):
    missing_columns = (
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    )
    return df.select("*", *(F.lit(name).alias(name) for name in missing_columns))


def create_dataframe(spark, rows, schema):
    """Create a DataFrame via Arrow, so reading it does not start Python workers on executors."""
    empty_table = spark.createDataFrame([], schema).limit(0).toArrow()
    records = [dict(zip(empty_table.column_names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, empty_table.schema)
    ).coalesce(2)


def read_table_rows(data_dir, name, *columns):
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def _tokenizer(name):
    return Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(text, name="byte_bpe_50k.json"):
    """Return the token ids for ``text`` using the ``tokenizers`` library directly."""
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids
