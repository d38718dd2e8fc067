import math
import random
import textwrap
from collections import Counter

import pytest
from pyspark.sql import functions as F

from remanso.llm.license_templates import STANDARD_TEMPLATES
from remanso.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_edge_case_corpus,
    only_built_in_functions,
    generate_text,
    has_python_operator,
)
from tests.support import assert_rows, make_df

NOTICES = dict(reversed(STANDARD_TEMPLATES))


def tree(spark, files):
    return make_df(
        spark,
        "doc_id long, path string, text string",
        [(doc_id, *file[:2]) for doc_id, file in enumerate(files)],
    )


def format_as_comment(notice):
    return textwrap.indent(textwrap.fill(notice, 70), "// ")


def test_files_use_declared_license_or_inherit_from_nearest_ancestor(
    spark, large_tables
):
    copyright_lines = "// Copyright 2020 Made Up Ltd.\n// All rights reserved.\n//\n"
    files = [
        (
            "app/LICENSE.md",
            f"MIT License\n\nCopyright (c) 2020 Made Up\n\n{NOTICES['MIT']}",
            "MIT",
            "app/LICENSE.md",
        ),
        ("app/src/deep/main.py", generate_text(1, 50), "MIT", "app/LICENSE.md"),
        ("./app//empty.py", None, "MIT", "app/LICENSE.md"),
        ("app/license.py", "def check(): pass", "MIT", "app/LICENSE.md"),
        (
            "app/a.java",
            f"{format_as_comment(NOTICES['Apache-2.0'])}\n{generate_text(2, 900)}",
            "Apache-2.0",
            "app/a.java",
        ),
        (
            "app/b.c",
            copyright_lines + format_as_comment(NOTICES["BSD-3-Clause"]),
            "BSD-3-Clause",
            "app/b.c",
        ),
        (
            "app/c.c",
            copyright_lines + format_as_comment(NOTICES["BSD-2-Clause"]),
            "BSD-2-Clause",
            "app/c.c",
        ),
        ("app/d.c", "/* SPDX-License-Identifier: GPL-2.0 */", "GPL-2.0", "app/d.c"),
        (
            "app/essay.txt",
            f"{generate_text(3, 30_000)}\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "app/essay.txt",
        ),
        ("app/vendor/COPYING", NOTICES["GPL-3.0"], "GPL-3.0", "app/vendor/COPYING"),
        ("app/vendor/lib/x.c", "int x;", "GPL-3.0", "app/vendor/COPYING"),
        ("app/vendor2/y.c", "int y;", "MIT", "app/LICENSE.md"),
        ("app/own/LICENCE", "Ask us first.", "NOASSERTION", "app/own/LICENCE"),
        ("app/own/z.c", "int z;", "NOASSERTION", "app/own/LICENCE"),
        ("application/w.c", "The public is free to read this program.", None, None),
        (None, "Released under the MIT License.", "MIT", None),
        (None, "no notice", None, None),
    ]
    with only_built_in_functions():
        licenses_df = scan_licenses(tree(spark, files))
    assert not has_python_operator(licenses_df)
    assert_rows(
        licenses_df.select("doc_id", "license", "stated_in"),
        [(doc_id, *file[2:]) for doc_id, file in enumerate(files)],
    )


def test_cosine_similarity_matches_brute_force(spark):
    templates = [(f"L{i}", generate_text(i, 12, vocabulary=40)) for i in range(8)]
    doc_freq = Counter(word for _, text in templates for word in set(text.split()))

    def compute_tfidf(text):
        counts = Counter(text.split()).items()
        weights = {
            word: (1 + math.log(count)) * (1 + math.log(9 / (1 + doc_freq[word])))
            for word, count in counts
        }
        return {
            word: weight / math.hypot(*weights.values())
            for word, weight in weights.items()
        }

    def cosine_similarity(left, right):
        return sum(
            weight * compute_tfidf(right).get(word, 0)
            for word, weight in compute_tfidf(left).items()
        )

    rng = random.Random(1)
    word_samples = [
        rng.sample(rng.choice(templates)[1].split(), rng.randint(1, 12))
        for _ in range(200)
    ]
    texts = [
        " ".join(sample) + " " + generate_text(seed, 2, vocabulary=60)
        for seed, sample in enumerate(word_samples, 100)
    ]
    files_df = tree(spark, [("file", text) for text in texts])
    licenses_df = scan_licenses(
        files_df, make_df(spark, "license string, text string", templates), 0.6
    ).orderBy("doc_id")
    for row, text in zip(licenses_df.collect(), texts, strict=True):
        best_score, name = max(
            (cosine_similarity(text, template_text), name)
            for name, template_text in templates
        )
        assert (row.license, row.cosine) == (
            (name, pytest.approx(best_score)) if best_score >= 0.6 else (None, None)
        )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_returns_one_result_per_row(spark, rows):
    tied_rows = (
        [
            (20, f"Released under the {name} License.", None, "LICENSE")
            for name in ("MIT", "ISC")
        ]
        if rows
        else []
    )
    licenses_df = scan_licenses(
        make_edge_case_corpus(spark, rows + tied_rows).withColumn(
            "path", F.col("source")
        )
    )
    expected = [(row[0], row[3] and "ISC") for row in rows] + [
        (20, "MIT"),
        (20, "ISC"),
    ] * bool(rows)
    assert_rows(licenses_df.select("doc_id", "license"), expected)
