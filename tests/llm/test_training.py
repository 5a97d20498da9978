"""Training texts and the toxicity network, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa

from quotelake.llm import toxicity
from quotelake.llm.sample import labelled_sample, labelled_texts


def test_samples_hold_whole_texts_once_and_ignore_partitions(spark):
    rows = [(i, f"text {i} " + "long " * 30_000 + "end" if i == 3 else f"text {i % 40}", "en" if i % 4 else "de") for i in range(200)]
    rows += [(300 + i, "copied", "fr") for i in range(50)] + [(400, None, "fr"), (401, "", "fr"), (402, "no label", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    sample = labelled_sample(docs, "lang", 1000)
    assert sorted(zip(sample.text, sample.lang, strict=True)) == sorted({(t, lang) for _, t, lang in rows if t and lang})
    few = labelled_sample(docs, "lang", 5)
    assert few.groupby("lang").size().to_dict() == {"de": 5, "en": 5, "fr": 1}
    assert few.equals(labelled_sample(docs.repartition(7, "text"), "lang", 5))
    labels = spark.createDataFrame([(3, 1), (5, 0), (7, None), (999, 1)], "doc_id long, toxic int")
    assert [(len(t), y) for t, y in labelled_sample(docs, "toxic", 5, labels=labels).itertuples(index=False)] == [(6, 0), (len(rows[3][1]), 1)]


def test_labelled_texts_are_all_there_once(spark):
    rows = [(i, f"text {i % 400}" + " long" * 30_000 * (i == 3), "en") for i in range(500)] + [(600, None, "en"), (601, "", "en"), (None, "no id", "en")]
    labels = [(i, i % 2) for i in range(0, 602, 3)] + [(3, 0), (9, None), (999, 1), (None, 1)]
    docs, known = spark.createDataFrame(rows + rows[:9], "doc_id long, text string, lang string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    text = {i: t for i, t, _ in rows if i is not None and t}
    found = labelled_texts(docs, "toxic", known, "lang").select("text", "toxic", "lang").collect()
    assert sorted(map(tuple, found)) == sorted({(text[i], y, "en") for i, y in labels if i in text and y is not None})


def _texts(count: int, seed: int) -> pd.DataFrame:
    """Toxic texts hold one of a few bad words anywhere, also at the end of a long text."""
    random.seed(seed)
    plain, bad = [f"word{i}" for i in range(300)], ["badone", "badtwo", "badthree"]
    rows = []
    for i in range(count):
        words = random.choices(plain, k=8000 if i % 100 < 2 else 60)
        if i % 2:
            words[-1 if i % 100 < 2 else random.randrange(60)] = random.choice(bad)
        rows.append((" ".join(words), i % 2, "en"))
    return pd.DataFrame(rows, columns=["text", "toxic", "lang"]).sort_values(["toxic", "text"], ignore_index=True)


def _right(model: toxicity.ToxicityModel, apart: pd.DataFrame) -> float:
    value, language = toxicity._responses(pa.array(apart.text), model)
    line = model.calibration[language]
    return float(((line[:, 0] * value + line[:, 1] > 0) == (apart.toxic == 1)).mean())


def test_training_beats_its_starting_values_on_other_texts():
    sample, apart = _texts(600, 1), _texts(300, 2)
    assert _right(toxicity.train(sample, 0.5, steps=0), apart) < 0.7
    assert _right(toxicity.train(sample, 0.5), apart) > 0.95


def test_network_equals_a_plain_one():
    model = toxicity.train(_texts(200, 3), 0.5, steps=20)
    texts = ["word1 badone word2 unknown word3", "badtwo", "Word5 WORD6, word7!", "unknown"]
    found, _ = toxicity._responses(pa.array(texts), model)
    for text, value in zip(texts, found, strict=True):
        rows = [toxicity._word_rows(pa.array([w]), model.slots, model.prints)[0][0] for w in re.findall(r"\w+", text)]
        vectors = np.concatenate([model.embedding[rows], np.zeros((2, toxicity.DIMENSIONS))])
        strongest = []
        for width, filters in zip(toxicity.WIDTHS, model.filters, strict=True):
            spots = [sum(vectors[at + o] @ filters[o] for o in range(width)) for at in range(len(vectors) - width + 1)]
            strongest.append(np.max(spots, axis=0))
        plain = np.maximum(np.concatenate(strongest), 0) @ model.output[1:] + model.output[0]
        assert abs(plain - value) < 1e-4


def test_every_labelled_text_counts_for_the_model(spark):
    rows = [(i, f"only{i} {'bad' if i % 2 else 'good'} word{i % 700} {'der' if i % 3 else 'the'}", "de" if i % 3 else "en", i % 2) for i in range(5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.fit_toxicity_model(docs.drop("toxic"), docs.select("doc_id", "toxic"), steps=1)
    held = Counter(word for _, text, _, _ in rows for word in text.split())
    place = {word: toxicity._word_rows(pa.array([word]), model.slots, model.prints)[0][0] for word in held}
    assert {word for word in held if place[word]} == {word for word in held if held[word] * toxicity.COMMON >= 2500}
    for k, lang in enumerate(["de", "en"]):
        times = Counter(word for _, text, own, _ in rows if own == lang for word in text.split() if place[word])
        total = sum(times[word] + 0.1 for word in held if place[word])
        for word in filter(place.get, held):
            assert abs(model.languages[k, place[word]] - np.log((times[word] + 0.1) / total)) < 1e-4


def test_blocks_learn_together(spark):
    rows, apart = _texts(900, 4).reset_index(names="doc_id"), _texts(300, 5)
    docs = spark.createDataFrame(rows)
    model = toxicity.fit_toxicity_model(docs.drop("toxic"), docs.select("doc_id", "toxic"), block_bytes=400_000, steps=1500)
    assert _right(model, apart) > 0.95
