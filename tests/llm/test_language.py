import os
import random

import numpy as np
import pytest

from stockroom.llm import language
from stockroom.llm.jobs import document_languages
from stockroom.llm.language import LanguageModel, fit_languages, predict_languages


def phrases_one_by_one(text: bytes, sample: bytes) -> int:
    """Longest matches by searching the sample itself; a character ends up in a phrase of its own if unknown."""
    count, at = 0, 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at:end + 1] in sample:
            end += 1
        count, at = count + 1, end
    return count


@pytest.mark.parametrize("side_by_side", [1, 4, 1000])
def test_phrases_of_whole_texts_match_plain_search(monkeypatch, side_by_side):
    monkeypatch.setattr(language, "SIDE_BY_SIDE", side_by_side)
    rng = random.Random(3)
    samples = {x: bytes(rng.choices(letters, k=700)) for x, letters in (("a", b"abc "), ("b", b"bcd "))}
    texts = [bytes(rng.choices(b"abcd ", k=n)) for n in (1, 2, 50, 300, 5000, 1024, 0, 7, 20_000)]
    got = LanguageModel.fit(samples).phrases(texts)
    assert got.tolist() == [[phrases_one_by_one(t, samples[x]) for x in "ab"] for t in texts]


def test_held_out_accuracy(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    rows = document_languages(spark, data_dir).collect()
    assert len(rows) == len(truth)
    held = [r for r in rows if r.held_out]
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in held]) > 0.97


def test_odd_rows(spark, make_docs):
    rows = [(1, "the cat sat on the mat", "en"), (2, "der hund und die katze", "de"), (3, "x", None), (None, "y", "en"),
            (1, "the cat sat on the mat", "en")]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = [None, "", "123 !?", "DIE KATZE", "the mat", "the mat", "漢字", "the cat " * 40_000]
    got = {r.id: r for r in predict_languages(make_docs(texts), model).collect()}
    assert [got[i].lang_pred for i in range(1, 7)] == ["und", "und", "und", "de", "en", "en"]
    assert got[7].lang_pred in ("de", "en") and got[8].lang_pred == "en"
    assert all(0 <= r.score <= 1 for r in got.values())
    nothing = fit_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r.lang_pred for r in predict_languages(make_docs(texts), nothing).collect()} == {"und"}
    assert predict_languages(make_docs([]), model).count() == 0
