"""The string kernel against a plain kernel ridge regression over sets of n-grams."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa

from hopgraph.llm import language


def _grams(text: str) -> set[str]:
    clean = "".join(c if c.isalpha() else "\n" for c in text.lower())
    clean = " ".join(part for part in clean.replace("\n", " ").split(" ")) if clean.strip() else " "
    while "  " in clean:
        clean = clean.replace("  ", " ")
    return {clean[i : i + n] for n in (1, 2, 3) for i in range(len(clean) - n + 1)}


def test_scores_equal_plain_kernel_ridge_regression(spark):
    """Made-up texts in two languages; with every text a landmark, the features lose nothing."""
    draw = random.Random(8)

    def text(syllables: list[str]) -> str:
        return " ".join("".join(draw.choices(syllables, k=3)) + draw.choice(["", "!", ", 7"]) for _ in range(draw.randrange(3, 9)))

    parts = {"aa": ["ka", "lo", "mí", "ru"], "bb": ["sch", "ein", "ung", "lo"]}
    rows = [(i, text(parts[lang]), lang) for i, lang in enumerate(["aa", "bb"] * 30)]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    sets = [_grams(t) for _, t, _ in rows]
    asked = [text(parts["aa"]), text(parts["bb"]), "Ωλ 漢字 ein", "x"]

    def alike(a: set[str], b: set[str]) -> float:
        return len(a & b) / math.sqrt(len(a) * len(b))

    kernel = np.array([[alike(a, b) for b in sets] for a in sets])
    goals = np.array([[1.0, -1.0] if lang == "aa" else [-1.0, 1.0] for _, _, lang in rows])
    weights = np.linalg.solve(kernel + language.RIDGE / 2 * np.eye(len(sets)), goals)
    margins = language.SHARPNESS * np.array([[alike(_grams(t), b) for b in sets] for t in asked]) @ weights
    want = np.exp(margins) / np.exp(margins).sum(axis=1, keepdims=True)
    assert np.allclose(model.scores(pa.array(asked)), want, atol=1e-3)


def test_no_two_ngrams_share_a_column():
    letters = [chr(c) for c in range(0x4E00, 0x4E00 + 20_000)]
    _, _, grams = language.text_grams(pa.array(["".join(letters)]))
    assert len(grams) == 3 * len(letters) - 3
