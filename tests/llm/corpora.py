"""Small test corpora. All texts, languages and URLs are synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow.parquet
from pyspark.sql.functions import lit

from tests.support.tables import create_arrow_table, create_df

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING",
    "labels": "doc_id BIGINT, quality INT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
    "pages": "page_id BIGINT, url STRING, html STRING",
}
SYLLABLES = {
    "en": "the ing er wh sh ough and ly",
    "de": "sch ein er keit pf ü und ung",
    "nl": "sch ij er heid aa oe en ing",
    "fr": "eau é que ment oi ç les on",
    "es": "ción ñ que mente ado ll los on",
    "xx": "жи ст ов ник ая ще по ый",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "42 !",
    "ÀB\u00a0c\u2003d\x1ce\x85f",
    "e \u0301 ΟΔΟΣ İ 😀",
]
EDGE_CASE_TEXTS += ["a\0b", "it 's it's"]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    row key size rank score place host path rule verdict label piece start length offset ids copies target chunk node
    text_hash draw features statistics is_query bin curve slot roles page weight epochs cutoff trust
""".split()


def prose(rng, words, lang="en"):
    syllables = SYLLABLES[lang].split()
    suffixes = [""] * 9 + ["."]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(suffixes)
        for _ in range(words)
    )


def junk(rng, words, lang="en"):
    tokens = prose(rng, words, lang).split()
    variants = [
        " | ".join(tokens),
        "!! ".join(tokens).upper(),
        "### ".join(tokens),
        " ".join(tokens[:1] * words),
    ]
    return rng.choice(variants)


def make_edge_case_documents(seed=0):
    """Return typical, edge-case and very long texts with random IDs, plus a duplicate row, a duplicate ID and null IDs."""
    rng = random.Random(seed)
    texts = [*EDGE_CASE_TEXTS, "a <|endoftext|>b", prose(rng, 40_000), "z" * 3000]
    texts += [prose(rng, rng.randint(1, 90)) for _ in range(120)]
    rows = list(zip(rng.sample(range(-50, 10**6), len(texts) - 1) + [2**62], texts))
    return [
        *rows,
        rows[20],
        (rows[21][0], "another text"),
        (None, "no id"),
        (None, None),
    ]


def table(spark, name, rows, ddl=None):
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal column names."""
    rows = create_df(spark, rows, ddl or SCHEMAS[name]).repartition(3)
    return rows.withColumns(
        {
            column: lit("in the way")
            for column in CONFLICTING_COLUMNS
            if column not in rows.columns
        }
    )


def write_corpus(folder, **rows_by_table):
    """Write the corpus tables to a folder as Parquet. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        pyarrow.parquet.write_table(
            create_arrow_table(rows_by_table.get(name, []), ddl),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def fetch_rows(folder, query):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection.sql(query).fetchall()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
