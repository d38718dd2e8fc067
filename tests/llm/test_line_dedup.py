import random
import time
from os.path import commonprefix

import pytest

from remanso.llm.line_dedup import drop_repeated_lines, build_line_dedup_report
from remanso.llm.queries import line_dedup, read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    make_edge_case_corpus,
    only_built_in_functions,
    generate_text,
    has_python_operator,
)
from tests.support import assert_rows


def is_one_edit_apart(left, right):
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left != right and (
        left[1:] == right[1:] or left[1:] == right or left == right[1:]
    )


def deduplicate_brute_force(texts, min_near_chars=20):
    seen, report = set(), []
    for doc_id, text in enumerate(texts):
        retained_lines, exact_count, near_count = [], 0, 0
        for raw_line in text.split("\n"):
            line = raw_line.strip(" \t\r")
            candidates = (
                other for other in seen if min(len(line), len(other)) >= min_near_chars
            )
            if line and line in seen:
                exact_count += 1
            elif any(
                abs(len(line) - len(other)) <= 1 and is_one_edit_apart(line, other)
                for other in candidates
            ):
                near_count += 1
            else:
                retained_lines.append(raw_line)
            seen.add(line)
        report.append((doc_id, "\n".join(retained_lines), exact_count, near_count))
    return report


@pytest.mark.parametrize("min_near_chars", [1, 16])
def test_dedup_matches_brute_force_for_edits_at_any_position(
    spark, large_tables, min_near_chars
):
    rng = random.Random(min_near_chars)
    lines = ["".join(rng.choices("ab é🙂", k=length)) for length in range(70)]
    while len(lines) < 1200:
        line = rng.choice(lines)
        for _ in range(rng.randrange(3)):
            position = rng.randint(0, len(line))
            line = (
                line[:position]
                + rng.choice(["", "a", "é"])
                + line[position + rng.randrange(2) :]
            )
        lines.append(line)
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    with only_built_in_functions():
        report_df = build_line_dedup_report(
            corpus(spark, texts), min_near_chars=min_near_chars
        )
    assert not has_python_operator(report_df)
    assert_rows(report_df, deduplicate_brute_force(texts, min_near_chars))


def test_long_lines_are_compared_without_truncation(spark):
    line = generate_text(1, 40_000)
    texts = [line, line[:-9] + "#" + line[-9:], "#" + line[1:-1] + "#"]
    assert_rows(
        build_line_dedup_report(corpus(spark, texts)),
        [(0, texts[0], 0, 0), (1, "", 0, 1), (2, texts[2], 0, 0)],
    )


def test_dedup_of_many_lines_is_fast_with_downstream_filter(spark):
    text = "\n".join(map(str, range(100_000)))
    start_time = time.monotonic()
    deduplicated_df = drop_repeated_lines(corpus(spark, [f"{text}\n7"])).filter(
        "text LIKE '%9'"
    )
    assert_rows(deduplicated_df, [(0, text)])
    assert time.monotonic() - start_time < 120


def test_zero_max_edits_removes_only_exact_duplicates(spark):
    texts = {
        7: "Posted on 2024-01-01 by Ana\r\n\nend",
        3: "Posted on 2024-01-02 by Ana\n\n  end",
    }
    expected = [(3, texts[3], 0, 0), (7, "Posted on 2024-01-01 by Ana\r\n", 1, 0)]
    assert_rows(build_line_dedup_report(corpus(spark, texts), max_edits=0), expected)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_preserves_all_rows_and_columns(spark, rows):
    docs = make_edge_case_corpus(spark, rows)
    deduplicated_df = drop_repeated_lines(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(row[0], "" if row[0] == 2**63 - 1 else row[1]) for row in rows],
    )


def test_line_dedup_query_matches_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    texts = [
        row.text for row in read_table(spark, data_dir).orderBy("doc_id").collect()
    ]
    assert_rows(line_dedup(spark, data_dir), deduplicate_brute_force(texts))
