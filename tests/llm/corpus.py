"""Small test corpora. All texts, conversations, toxic phrases and credentials are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_arrow_table, make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality bigint, toxic bigint"
PAGES_SCHEMA = "page_id bigint, url string"
CONVERSATIONS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

_SYLLABLES = "ka lo mi nu pe ra si tu vo we xa yo zu be do fi".split()
VOCABULARY = [
    "".join(parts) for size in (2, 3) for parts in product(_SYLLABLES, repeat=size)
]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=num_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "Two  words",
    "two\nwords ",
    "a b c d e",
    "a b c d e f",
    "É é İ ı K ſ 😀\u00a0glued\u2003on\u0085here \x00 \x1c\x1f <|endoftext|>, it's  so 'tis",
    "line\nline\n\n \n \nline \nother\r\nother\r\nother",
    "1 2 3 4 5 6 7 8 x 1 2 3 4 5 6 7 8 9 <#*$%&|>",
    "ha " * 9,
    '😀 PassWord\' : "hunter2." toKen=abcdefgh token=abc secret=token=xy api_key=AKIA'
    + "Z9" * 8,
    "token = " + "0f" * 12 + " AKIA123 " + "ab" * 11 + "c APIKEY:short",
    "Licensed CC-BY-SA; cc  by! ALL\nRIGHTS\treserved. acc by éGeneral Public License cc byé",
    "gnu general_public_license",
    generate_text(1, 40_000) + " all rights reserved password=atTheVeryEnd",
    generate_text(2, 200),
    generate_text(2, 200),
    generate_text(2, 197),
    "x" * 30_000,
    None,
]
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http://org",
    "http://org/",
    "HTTP://WWW.Example.ORG/es/1?x#y",
    "https://example.org/ES/",
    "https://example.org/en/123",
    "https://notexample.org/es/",
    "https://example.org:80/es/",
    "https://É.example.com/de/a\nb",
    "https://shop.com?to=http://example.org/es/",
    "https://casino.com/fr/",
    "https://dotcom/de/%zz",
]
EDGE_CASE_TURNS = [
    *[
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi!"),
        (1, 2, "assistant", "Hello? \n\x0b"),
    ],
    *[(2, None, None, None), (2, None, "user", "No number"), (2, 7, "", "No role.")],
    *[(3, 0, "user", "Twice.")] * 2,
    *[(3, 0, "assistant", "Tied."), (3, 5, "agent", "Twice."), (3, 9, "user", " \t\r")],
    *[
        (4, -3, "assistant", "Cut off\u00a0"),
        (4, 4, "system", "Late!"),
        (4, 6, "User", "😀."),
    ],
    *[
        (5, 0, "system", "Alone."),
        (6, None, "tool", ""),
        (7, 0, "^", "x."),
        (7, 1, "$", "y."),
    ],
    *[(None, 1, "user", generate_text(3, 40_000)), (None, 2, "assistant", "No id.")],
]


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with IDs from 0 and sources alternating between "web" and null."""
    return make_df(spark, DOCUMENTS_SCHEMA, _make_document_rows(texts))


def write_corpus(folder: Path, texts=(), labels=(), urls=(), turns=()) -> str:
    tables = {
        "documents": make_arrow_table(DOCUMENTS_SCHEMA, _make_document_rows(texts)),
        "labels": make_arrow_table(LABELS_SCHEMA, labels),
        "pages": make_arrow_table(PAGES_SCHEMA, enumerate(urls)),
        "conversations": make_arrow_table(CONVERSATIONS_SCHEMA, turns),
    }
    folder.mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_table_rows(folder: str, name: str = "documents") -> list[dict]:
    return pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()


def _make_document_rows(texts: Iterable[str | None]) -> list[tuple]:
    return [
        (doc_id, text, "en", ("web", None)[doc_id % 2], len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
