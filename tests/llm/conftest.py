"""Fixtures for the training-data operators: made-up rows, odd ones included."""

from __future__ import annotations

import os
import random

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    return folder


def made_up_texts() -> list[str | None]:
    """Invented texts: copies, near copies, odd white space, long and empty ones."""
    rng = random.Random(7)
    words = ["Ash", "birch", "cedar,", "élan", "fir.", "GUM", "hazel", "ivy", "jute", "kelp#", "licht", "moss", "x1", "\U0001f332"]
    base = [" ".join(rng.choices(words, k=n)) for n in (3, 5, 40, 60, 90, 200)]
    near = base[4].replace("moss", "peat", 1)
    lines = "\n".join([base[0], base[1], base[0], "", " ", base[0]])
    odd = [None, "", " ", "a", "\n", "a  b \n c", "under the MIT-License, CC by nc", base[2] + "  \t" + base[3], "w " * 3000, "z" * 5000]
    return [*base, base[2], base[2], near, lines, *odd]


@pytest.fixture(scope="session")
def docs(spark):
    """Documents with a null key, a repeated row and a column whose name an operator also uses."""
    rows = [(i, text, "old") for i, text in enumerate(made_up_texts())]
    rows += [(None, "text without a key", "old"), rows[3]]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
