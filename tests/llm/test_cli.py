"""CLI tests for the corpus jobs. All texts, insults and benchmark items are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from remanso.llm import model_files
from remanso.llm.cli import main
from remanso.llm.encoding import resolve_tokenizer_path
from remanso.llm.fingerprints import Rarity, compute_digests
from remanso.llm.language import identify_languages, train_language_model
from remanso.llm.queries import BYTE_TOKENIZER
from remanso.llm.token_files import read_token_files
from remanso.llm.toxicity import ToxicityModel
from remanso.llm.words import Vocabulary
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    corpus,
    get_reference_token_ids,
    generate_text,
)
from tests.support import assert_rows, make_df, collect_rows


@pytest.fixture
def run(spark, tmp_path):
    """Run a job, expanding `@name` to a path under `tmp_path`. DataFrames passed by keyword are written there first."""

    def run_job(*args, **inputs):
        for name, df in inputs.items():
            df.write.parquet(str(tmp_path / name))
        main(
            [str(tmp_path / arg[1:]) if arg.startswith("@") else arg for arg in args],
            spark,
        )

    return run_job


@pytest.fixture
def read(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def test_saved_language_model_matches_in_memory_predictions(spark, run, read):
    rows = [
        (1, "the cat sat with them " * 30, "en", None),
        (2, "o cão não viu a ação " * 30, "pt", None),
    ]
    run(
        "train-language",
        "@docs",
        "@model",
        docs=make_df(spark, DOCUMENT_SCHEMA, [*rows, (3, None, None, None)]),
    )
    run("identify-languages", "@docs", "@model", "--save", "@found")
    assert collect_rows(read("found")) == collect_rows(
        identify_languages(read("docs"), train_language_model(read("docs")))
    )
    run("keep-languages", "@docs", "@model", "@kept", "--languages", "pt,es")
    assert_rows(read("kept"), rows[1:])


def test_saved_toxicity_model_scores_new_corpus(spark, run, read):
    texts = [
        generate_text(seed, 30, vocabulary=200) + " insult" * (seed % 5 == 0)
        for seed in range(300)
    ]
    inputs = {"toxic": corpus(spark, texts[::10]), "unlabelled": corpus(spark, texts)}
    run("train-toxicity", "@toxic", "@unlabelled", "0.2", "@model", **inputs)
    run(
        "score-toxicity",
        "@new",
        "@model",
        "--save",
        "@scores",
        new=corpus(spark, ["calm words", "an insult", None]),
    )
    assert_rows(
        read("scores").selectExpr("doc_id", "score > 0.3"),
        [(0, False), (1, True), (2, False)],
    )


def test_saved_rarity_keeps_fingerprints_stable_across_corpora(spark, run, read):
    texts = [generate_text(seed, 400) for seed in range(5)]
    run("measure-rarity", "@docs", "@rarity", docs=corpus(spark, texts))
    run("fingerprint", "@later", "@rarity", "@prints", later=corpus(spark, texts[:1]))
    expected = compute_digests(pa.array(texts), Rarity.measure(read("docs")))[
        0
    ].tobytes()
    assert read("prints").first().fingerprint == expected


@pytest.mark.parametrize("words", [[], [3, 2**64 - 1]], ids=["empty", "extreme"])
def test_model_file_round_trips_and_rejects_overwrite_and_wrong_type(
    spark, path, words
):
    model = ToxicityModel(Vocabulary.of(words), np.arange(len(words)) / 3, -0.1)
    model_files.save_toxicity_model(spark, model, path)
    with pytest.raises(FileExistsError):
        model_files.save_rarity(spark, Rarity((0,)), path)
    with pytest.raises(ValueError, match="no language model"):
        model_files.load_language_model(spark, path)
    loaded = model_files.load_toxicity_model(spark, path)
    assert (loaded.vocabulary.hashes.tolist(), list(loaded.weights), loaded.bias) == (
        words,
        list(model.weights),
        -0.1,
    )


def test_cleaning_jobs_can_be_chained(spark, run, read):
    original, leaked, clean = (generate_text(seed, 80) for seed in range(3))
    docs = corpus(
        spark,
        [f"{original}\nfooter", f"{original} and more", leaked, f"{clean}\nfooter"],
    )
    items = make_df(
        spark, "item_id long, question string, answer string", [(7, leaked, None)]
    )
    run("drop-repeated-lines", "@docs", "@lines", "--max-edits", "0", docs=docs)
    run("drop-near-duplicates", "@lines", "@distinct")
    run("decontaminate", "@distinct", "@items", "@clean", items=items)
    assert_rows(read("clean"), [(0, f"{original}\nfooter"), (3, clean)])


def test_license_scan_uses_custom_templates(spark, run, read):
    docs = make_df(
        spark,
        "doc_id long, path string, text string",
        [(1, "a/LICENSE", generate_text(1, 30)), (2, "a/b/c", "x")],
    )
    templates = make_df(
        spark, "license string, text string", [("Own", generate_text(1, 30))]
    )
    run(
        "scan-licenses",
        "@docs",
        "--templates",
        "@templates",
        "--save",
        "@found",
        docs=docs,
        templates=templates,
    )
    assert_rows(read("found").select("doc_id", "license"), [(1, "Own"), (2, "Own")])


def test_token_counts_are_consistent_across_jobs(spark, run, read, tmp_path):
    rows = [
        (seed, generate_text(seed, 50), "en", "web" if seed % 2 else "books")
        for seed in range(6)
    ]
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    num_tokens = sum(
        len(get_reference_token_ids(BYTE_TOKENIZER, row[1])) for row in rows
    )
    run(
        "count-tokens",
        "@docs",
        tokenizer_path,
        "@cache",
        "--save",
        "@counts",
        docs=make_df(spark, DOCUMENT_SCHEMA, rows),
    )
    run("write-tokens", "@docs", tokenizer_path, "@tokens", "--encoding", "delta")
    run(
        "pack",
        "@docs",
        tokenizer_path,
        "@sequences",
        "--window",
        "128",
        "--weights",
        '{"web": 3, "books": 1}',
    )
    results = (
        read("counts"),
        read_token_files(spark, str(tmp_path / "tokens")),
        read("sequences"),
    )
    totals = [result.groupBy().sum("n_tokens").first()[0] for result in results]
    assert totals == [num_tokens, num_tokens + len(rows), num_tokens + len(rows)]
    assert_rows(read("sequences").selectExpr("length(ids)").distinct(), [(128 * 4,)])
