"""Small synthetic corpora and test helpers."""

import random
import re
from contextlib import contextmanager
from functools import cache

import pytest
from tokenizers import Tokenizer

from remanso.llm.encoding import resolve_tokenizer_path
from remanso.sources.workspace import materialize
from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Names that collide with the operators' internal columns, and names that need quoting.
CONFLICTING_COLUMNS = (
    "row",
    "document",
    "digest",
    "score",
    "line",
    "n_tokens",
    "start",
    "ids",
    "queue",
    "_slice",
    "a.b",
    "a`b",
)


def generate_text(seed, num_words, vocabulary=5000):
    """Generate a text of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, " \t\r\n \n", "en", "web"),
    (4, "one", None, "books"),
    (5, generate_text(5, 30_000), "en", "books"),
    (6, "x" * 40_000, "en", None),
    (7, "Ünïcödé 日本語 🙂\x00 <|endoftext|> it's  so,\nÉ.", "fr", "web"),
    (8, generate_text(8, 40), "en", "web"),
    (8, generate_text(8, 40), "en", "web"),
    (9, generate_text(9, 40), "en", "web"),
    (9, generate_text(10, 40), "en", "web"),
    (None, generate_text(11, 40), "en", "web"),
    (-(2**63), "12 345", "en", "web"),
    (2**63 - 1, generate_text(8, 40), "en", "code"),
]


def corpus(spark, texts):
    """Build a documents DataFrame with ids starting at 0, or taken from the keys if `texts` is a dict."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return make_df(spark, "doc_id long, text string", list(rows))


def make_edge_case_corpus(spark, rows=EDGE_CASE_ROWS):
    """Build a corpus with nulls in every column, empty and long texts, duplicate rows and ids, and conflicting column names."""
    docs = make_df(spark, DOCUMENT_SCHEMA, rows)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, docs.lang))


@cache
def library_tokenizer(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def get_reference_token_ids(name, text):
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def has_python_operator(df):
    """Return whether the DataFrame's optimized plan has an operator that runs outside the JVM."""
    return bool(
        re.search(
            "Python|Pandas|Arrow|RDD",
            df._jdf.queryExecution().optimizedPlan().toString(),
        )
    )


@contextmanager
def only_built_in_functions():
    """Fail if a DataFrame materialized within the block uses a Python operator."""

    def check_and_materialize(df):
        assert not has_python_operator(df)
        return materialize(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("remanso.llm.corpus.materialize", check_and_materialize)
        yield
