"""Save and load trained models as small JSON files, so later runs can apply them to other corpora.

Numbers round-trip exactly, so a loaded model gives the same results. Writes are atomic on any file system
that Spark supports and never overwrite an existing file.
"""

from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from remanso.llm.fingerprints import Rarity
from remanso.llm.gru import BidirectionalGru, Recurrence
from remanso.llm.language import LanguageModel
from remanso.llm.toxicity import ToxicityModel
from remanso.llm.words import Vocabulary
from remanso.sources.files import FileStore


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    parameters = [values.tolist() for values in model.network.parameters]
    _write(spark, path, "language", languages=model.languages, parameters=parameters)


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    payload = _read(spark, path, "language")
    *recurrent, output, bias = (
        np.array(values, np.float32) for values in payload["parameters"]
    )
    network = BidirectionalGru(
        Recurrence(*recurrent[:2]), Recurrence(*recurrent[2:]), output, bias
    )
    return LanguageModel(payload["languages"], network)


def save_toxicity_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    word_hashes = model.vocabulary.hashes.tolist()
    weights = model.weights.tolist()
    _write(spark, path, "toxicity", words=word_hashes, weights=weights, bias=model.bias)


def load_toxicity_model(spark: SparkSession, path: str) -> ToxicityModel:
    payload = _read(spark, path, "toxicity")
    return ToxicityModel(
        Vocabulary.of(payload["words"]),
        np.array(payload["weights"], float),
        payload["bias"],
    )


def save_rarity(spark: SparkSession, rarity: Rarity, path: str) -> None:
    """Save the rarity ranks. Fingerprints are comparable only if they were computed with the same ranks."""
    _write(spark, path, "rarity", ranks=list(map(int, rarity.ranks)))


def load_rarity(spark: SparkSession, path: str) -> Rarity:
    return Rarity(tuple(_read(spark, path, "rarity")["ranks"]))


def _write(spark: SparkSession, path: str, kind: str, **payload: Any) -> None:
    store = FileStore(spark, path)
    if store.exists(path):
        raise FileExistsError(path)
    store.write_json(store.qualified(path), {"kind": kind, **payload})


def _read(spark: SparkSession, path: str, kind: str) -> dict[str, Any]:
    payload = FileStore(spark, path).read_json(path)
    if not isinstance(payload, dict) or payload.get("kind") != kind:
        raise ValueError(f"{path} holds no {kind} model")
    return payload
