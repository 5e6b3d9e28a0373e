"""Synthetic documents and helpers for testing the corpus operators."""

import random

import pyarrow as pa

# Names of the operators' intermediate columns. Input DataFrames may already contain any of them.
CONFLICTING_COLUMNS = (
    "doc",
    "key",
    "words",
    "lines",
    "size",
    "block",
    "tree",
    "numbers",
    "share",
    "verdict",
    "row",
    "a.b",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two words",
    "\n\nblank  lines\r\n\n",
    "İß K 😀 漢字 \x00",
)


def prose(seed, n_words, alphabet="abcdefghilmnoprstu"):
    """Generate text of random words. Different seeds are very unlikely to share a word sequence."""
    rng = random.Random(f"{seed} {alphabet}")
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits):
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = prose(f"{seed} {index}", 1, "qvwxyz")
    return " ".join(words)


def make_documents_df(spark, rows):
    """Create a DataFrame from (doc_id, text[, source[, lang]]) rows, adding every column in ``CONFLICTING_COLUMNS``."""
    schema = pa.schema(
        {"doc_id": pa.int64()}
        | dict.fromkeys(("text", "source", "lang", *CONFLICTING_COLUMNS), pa.string())
    )
    records = [
        dict(zip(schema.names, row)) | dict.fromkeys(CONFLICTING_COLUMNS, "extra")
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def collect_by_doc_id(df):
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def keeps_extra_columns(rows):
    return all(row[name] == "extra" for row in rows for name in CONFLICTING_COLUMNS)
