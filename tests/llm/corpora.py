"""Small test corpora. All texts, including the low-quality and toxic examples, are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelcast.llm.corpus import TABLE_SCHEMAS
from parcelcast.runtime import create_small_df

SYLLABLES = {
    "aa": ("ka", "to", "mi", "ra", "su", "ne", "ho", "yu"),
    "bb": ("sch", "ung", "ä", "ter", "lich", "ge", "ß", "ein"),
    "cc": ("ра", "ко", "ни", "ст", "ов", "ле", "ды", "жу"),
}
INTERNAL_COLUMN_NAMES = (
    *(
        "key",
        "label",
        "score",
        "words",
        "word",
        "lines",
        "windows",
        "measures",
        "stratum",
        "cutoffs",
        "place",
    ),
    *(
        "size",
        "shard",
        "fingerprint",
        "terms",
        "token",
        "count",
        "row",
        "order",
        "weight",
        "n_words",
        "rule",
        "host",
    ),
)


def prose(seed, length=80, lang="aa"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(length)
    )


def junk(seed, length=80, lang="aa"):
    words = prose(seed, length, lang).split()
    return (
        " ".join(f"{word}###" for word in words)
        if seed % 2
        else " | ".join(words).upper()
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "12 345 !!!",
    "ÄÖÜ İstanbul ΣΊΣΥΦΟΣ \U0001f600 a b  c \x1c\x85 \x00 nul",
    " a b c a b c a b\n\n x \n x \nx\r\n x <|endoftext|> it's, don't.  \n\n",
    "same " * 300,
    "x" * 20_000,
    prose(9001, 30_000),
]


def make_document(doc_id, text, lang="aa", source="web"):
    return doc_id, text, lang, source, text and len(text) or None


def make_edge_case_documents():
    """Build a document for each edge-case text, plus duplicate texts, a duplicate row and rows with null metadata."""
    rows = [
        make_document(-number, text) for number, text in enumerate(EDGE_CASE_TEXTS, 1)
    ]
    duplicate = make_document(2**62, prose(9002))
    return [
        *rows,
        duplicate,
        duplicate,
        make_document(None, prose(9003)),
        make_document(-50, prose(9002), None, None),
    ]


def make_documents_df(spark, rows):
    return create_small_df(spark, rows, TABLE_SCHEMAS["documents"]).repartition(3)


def make_texts_df(spark, texts):
    return make_documents_df(
        spark, [make_document(*id_and_text) for id_and_text in enumerate(texts)]
    )


def make_labels_df(spark, labels):
    return create_small_df(spark, enumerate(labels), "doc_id long, label int")


def with_clashing_columns(df):
    return df.withColumns({name: lit("untouched") for name in INTERNAL_COLUMN_NAMES})


def write_corpus(folder, **tables):
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), Path(folder, f"{name}.parquet")
        )
    return str(folder)
