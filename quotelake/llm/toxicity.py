"""Toxicity of documents: a convolutional text classifier in numpy.

Words are hashed to learned embeddings.  A fingerprint tells the words of the
training texts from others that fall on the same slot, which count as no word.  Filters over one, two and three
neighbouring words slide over the text, and each keeps its strongest response.
A logistic layer turns these responses into a score.  What counts as toxic is calibrated
for each language, which a table of word weights guesses from the same words.

All labelled texts teach.  Spark counts their words, deals them into blocks that
train side by side, averages what the blocks learned, and counts responses for the calibration.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.rows import map_texts, slices
from quotelake.llm.sample import labelled_texts
from quotelake.llm.text import ALPHANUMERIC, hashed_words

#: Bytes of text that one task trains on, and the texts of either label that it has at least, if need be shared with other tasks.
BLOCK_BYTES, BLOCK_TEXTS = 64 << 20, 200
SLOT_BITS, DIMENSIONS, FILTERS = 18, 8, 4
WIDTHS = (1, 2, 3)
#: A word gets an embedding if it occurs in this many texts, and in one of COMMON texts of a label.
LEAST_TEXTS, COMMON = 4, 500
#: With this many toxic texts of its own, a language's calibration counts texts of others half.
FEW_TOXIC = 20
#: The least number of training steps, the texts in each, how far a step goes, and the share of words left out at random.
STEPS, BATCH, RATE, LEFT_OUT = 3000, 32, 0.05, 0.6


class ToxicityModel(NamedTuple):
    """Slots and fingerprints of words, embeddings (row 0: no word), filters per width, output weights, word weights of languages, and (slope, offset) per language."""

    slots: np.ndarray
    prints: np.ndarray
    embedding: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray
    languages: np.ndarray
    calibration: np.ndarray
    empty: float


def _slots_of(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (hashes & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64), (hashes >> np.uint64(32)).astype(np.uint32)


def _word_rows(texts: pa.Array, slots: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows with a gap of two empty words behind every text, and the start of each text in them."""
    words = hashed_words(texts, ALPHANUMERIC)
    gap = max(WIDTHS) - 1
    count = np.diff(words.first)
    slot, fingerprint = _slots_of(words.hashes)
    rows = np.zeros(len(slot) + gap * len(count), np.int32)
    rows[np.arange(len(slot)) + gap * np.repeat(np.arange(len(count)), count)] = np.where(prints[slot] == fingerprint, slots[slot], 0)
    return rows, words.first[:-1] + gap * np.arange(len(count))


def _word_counts(texts: pa.Array, language: np.ndarray, toxic: np.ndarray) -> pd.DataFrame:
    """For every word, language and label: how many texts hold the word, and how often it occurs."""
    words = hashed_words(texts, ALPHANUMERIC)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    order = np.lexsort((text, toxic[text], language[text], words.hashes))
    word, text = words.hashes[order].view(np.int64), text[order]
    new = np.append(True, word[1:] != word[:-1])[: len(word)]
    kind = language * 2 + toxic
    new_kind = new | np.append(True, kind[text[1:]] != kind[text[:-1]])[: len(word)]
    new_text = new | np.append(True, text[1:] != text[:-1])[: len(word)]
    at = np.flatnonzero(new_kind)
    held = np.add.reduceat(new_text.astype(np.int64), at) if len(at) else at
    return pd.DataFrame({"word": word[at], "language": language[text[at]], "toxic": toxic[text[at]], "texts": held, "times": np.diff(np.append(at, len(word)))})


def _enough(in_clean: np.ndarray | Column, in_toxic: np.ndarray | Column, clean: int, toxic: int) -> np.ndarray | Column:
    """Whether words that so many clean and toxic texts hold get an embedding."""
    return (in_clean + in_toxic >= LEAST_TEXTS) & ((in_clean * COMMON >= max(clean, 1)) | (in_toxic * COMMON >= max(toxic, 1)))


def _untrained(word: np.ndarray, texts: np.ndarray, times: np.ndarray, positive: float) -> ToxicityModel:
    """A model of these words with random layers; ``times`` (languages x words) tells the languages apart.

    Of two words on one slot, that in more texts stays.
    """
    random = np.random.default_rng(7)
    order = np.lexsort((word, texts))
    size = len(word) + 1
    slots, prints = np.zeros(1 << SLOT_BITS, np.int32), np.zeros(1 << SLOT_BITS, np.uint32)
    slot, fingerprint = _slots_of(word[order].view(np.uint64))
    slots[slot], prints[slot] = np.arange(1, size), fingerprint
    embedding = random.normal(0, 0.1, (size, DIMENSIONS)).astype(np.float32)
    embedding[0] = 0
    filters = [random.normal(0, (w * DIMENSIONS) ** -0.5, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    output = random.normal(0, 0.3, 1 + FILTERS * len(WIDTHS))
    counts = times[:, order] + 0.1
    languages = np.zeros((len(times), size), np.float32)
    languages[:, 1:] = np.log(counts / counts.sum(axis=1, keepdims=True))
    return ToxicityModel(slots, prints, embedding, filters, output, languages, np.tile([0.0, _logit(positive)], (len(times), 1)), positive)


def _strongest(rows: np.ndarray, starts: np.ndarray, model: ToxicityModel, places: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each filter's largest response in each text (texts x filters), and the positions where it occurs if asked for."""
    pooled, at = [], []
    ends = np.append(starts[1:], len(rows))
    for width, filters in zip(WIDTHS, model.filters, strict=True):
        table = np.einsum("rd,wdf->wfr", model.embedding, filters)
        for f in range(FILTERS):
            response = table[0, f][rows]
            for offset in range(1, width):
                response[:-offset] += table[offset, f][rows[offset:]]
                response[ends - offset] = -np.inf  # here the filter would reach into the next text
            best = np.maximum.reduceat(response, starts)
            pooled.append(best)
            if places:
                text = np.repeat(np.arange(len(starts)), ends - starts)
                hits = np.flatnonzero(response == best[text])
                at.append(hits[np.unique(text[hits], return_index=True)[1]])
    return np.stack(pooled, axis=1), at


def _language(rows: np.ndarray, starts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.stack([np.add.reduceat(w[rows], starts) for w in weights], axis=1).argmax(axis=1)


def _chance(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -600, 600)))


def _responses(texts: pa.Array, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray]:
    """The output layer's sum and the guessed language of each text."""
    rows, starts = _word_rows(texts, model.slots, model.prints)
    pooled, _ = _strongest(rows, starts, model)
    return np.maximum(pooled, 0) @ model.output[1:] + model.output[0], _language(rows, starts, model.languages)


def _learn(model: ToxicityModel, rows: np.ndarray, starts: np.ndarray, label: np.ndarray, random: np.random.Generator, steps: int) -> None:
    """Move embeddings, filters and output weights along the gradient (Adagrad) of the logistic loss, a few texts at a time.

    Either label gives half of each step, and all its texts have their turn before one comes again.
    Only a filter's strongest response in a text has a gradient.  Most words are left
    out of each step at random, so that all telling words of a text are learned, not
    just the strongest.
    """
    layers = (model.embedding, *model.filters, model.output)
    squares = [np.full_like(a, 1e-8) for a in layers]
    ends = np.append(starts[1:], len(rows))
    groups = [np.flatnonzero(label == k) for k in (0, 1)]
    if not all(map(len, groups)):
        return
    half = BATCH // 2
    turns = [np.concatenate([random.permutation(group) for _ in range(steps * half // len(group) + 1)]) for group in groups]
    for step in range(steps):
        texts = np.concatenate([turn[step * half : (step + 1) * half] for turn in turns])
        size = ends[texts] - starts[texts]
        first = np.cumsum(size) - size
        words = rows[np.repeat(starts[texts] - first, size) + np.arange(size.sum())]
        words = np.where(random.random(len(words), np.float32) < LEFT_OUT, 0, words)
        used, at_used = np.unique(words, return_inverse=True)
        pooled, places = _strongest(at_used, first, model._replace(embedding=model.embedding[used]), places=True)
        active = np.maximum(pooled, 0)
        slope = (label[texts] - _chance(active @ model.output[1:] + model.output[0])) / len(texts)
        gradients = [np.zeros_like(f) for f in model.filters]
        touched, pulls = [], []
        for i, at in enumerate(places):
            width, f = divmod(i, FILTERS)
            back = (slope * model.output[1 + i] * (pooled[:, i] > 0)).astype(np.float32)
            for offset in range(WIDTHS[width]):
                near = words[np.minimum(at + offset, len(words) - 1)]
                gradients[width][offset, :, f] = back @ model.embedding[near]
                touched.append(near)
                pulls.append(back[:, None] * model.filters[width][offset, :, f])
        word, place = np.unique(np.concatenate(touched), return_inverse=True)
        pull = np.zeros((len(word), DIMENSIONS), np.float32)
        np.add.at(pull, place, np.concatenate(pulls))
        pull[word == 0] = 0
        squares[0][word] += pull**2
        model.embedding[word] += RATE * pull / np.sqrt(squares[0][word])
        for layer, square, gradient in zip(layers[1:], squares[1:], [*gradients, np.append(slope.sum(), slope @ active)], strict=True):
            square += gradient**2
            layer += RATE * gradient / np.sqrt(square)


def train(sample: pd.DataFrame, positive: float, steps: int = STEPS) -> ToxicityModel:
    """Fit to ``text, toxic, lang`` rows in memory; ``positive`` is the share of toxic documents among all labelled ones.

    All layers start at random.  Every fifth text is left out of their training and
    calibrates the languages.
    """
    texts, label = pa.array(sample["text"], pa.string()), sample["toxic"].to_numpy(dtype=np.int64)
    names, language = np.unique(sample["lang"].fillna("").to_numpy(dtype=str), return_inverse=True)
    counts = _word_counts(texts, language, label)
    held = counts.pivot_table("texts", "word", "toxic", "sum", fill_value=0).reindex(columns=[0, 1], fill_value=0)
    held = held[_enough(held[0], held[1], (label == 0).sum(), (label == 1).sum())]
    times = counts.pivot_table("times", "word", "language", "sum", fill_value=0).reindex(index=held.index, columns=range(len(names)), fill_value=0)
    model = _untrained(held.index.to_numpy(np.int64), held.sum(axis=1).to_numpy(), times.to_numpy(float).T, positive)
    fitted = np.arange(len(label)) % 5 > 0
    _learn(model, *_word_rows(texts.filter(pa.array(fitted)), model.slots, model.prints), label[fitted], np.random.default_rng(7), steps)
    value, guessed = _responses(texts.filter(pa.array(~fitted)), model)
    return model._replace(calibration=_calibrate(value, guessed, label[~fitted], np.ones(len(value)), model, label.mean()))


def _logit(share: float) -> float:
    share = min(max(share, 1e-3), 1 - 1e-3)
    return float(np.log(share / (1 - share)))


def _calibrate(value: np.ndarray, language: np.ndarray, label: np.ndarray, texts: np.ndarray, model: ToxicityModel, toxic: float) -> np.ndarray:
    """Slope and offset for each language: the slope of a logistic fit, around the threshold with the fewest errors.

    Each response, guessed language and label counts for so many ``texts``; ``toxic`` is the share of toxic training texts.
    """
    if not len(value) or not 0 < toxic < 1:
        return model.calibration
    positive = model.empty
    weight = np.where(label == 1, positive / toxic, (1 - positive) / (1 - toxic)) * texts
    order = np.argsort(value)
    spread = np.sqrt(np.average((value - np.average(value, weights=texts)) ** 2, weights=texts)) + 1e-9
    middle = (np.append(value[order[0]] - 1, value[order]) + np.append(value[order], value[order[-1]] + 1)) / 2
    lines = []
    for k in range(len(model.languages)):
        # The fewer toxic texts a language has, the more the others count.
        own = texts[(language == k) & (label == 1)].sum()
        near = weight * np.where(language == k, 1.0, FEW_TOXIC / (FEW_TOXIC + own))
        x, line = np.stack([value / spread, np.ones_like(value)], axis=1), np.array([1.0, 0.0])
        for _ in range(30):
            p = _chance(x @ line)
            step = np.linalg.solve((x.T * (near * p * (1 - p))) @ x + np.eye(2), x.T @ (near * (label - p)) - (line - [1.0, 0.0]))
            line = line + step / max(1.0, np.abs(step).max())
        missed = np.append(0, np.cumsum((near * label)[order]))
        wrong = missed + (near * (1 - label)).sum() - np.append(0, np.cumsum((near * (1 - label))[order]))
        best = np.flatnonzero(wrong <= wrong.min() + 1e-9)
        threshold = (middle[best[0]] + middle[best[-1]]) / 2
        slope = max(line[0], 0.1) / spread
        lines.append([slope, -slope * threshold])
    return np.array(lines)


def _count_all(texts: DataFrame, names: list[str], clean: int, toxic: int) -> pd.DataFrame:
    """``word, texts`` and the occurrences in each language ``l0, l1, ...`` of all words in ``texts`` that get an embedding."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            language = np.searchsorted(names, batch.column(1).to_numpy(zero_copy_only=False).astype(str))
            yield pa.RecordBatch.from_pandas(_word_counts(batch.column(0), language, batch.column(2).to_numpy().astype(np.int64)), preserve_index=False)

    counts = texts.select("text", "lang", "toxic").mapInArrow(count, "word long, language long, toxic long, texts long, times long")
    held = [F.sum(F.when(F.col("toxic") == k, F.col("texts")).otherwise(0)).alias(f"held{k}") for k in (0, 1)]
    times = [F.sum(F.when(F.col("language") == k, F.col("times")).otherwise(0)).alias(f"l{k}") for k in range(len(names))]
    words = counts.groupBy("word").agg(*held, *times).where(_enough(F.col("held0"), F.col("held1"), clean, toxic))
    return words.select("word", (F.col("held0") + F.col("held1")).alias("texts"), *[f"l{k}" for k in range(len(names))]).toPandas()


def _layers(model: ToxicityModel) -> np.ndarray:
    """All values that training changes, in one row."""
    return np.concatenate([layer.ravel() for layer in (model.embedding, *model.filters, model.output)])


def _with_layers(model: ToxicityModel, values: np.ndarray) -> ToxicityModel:
    """A copy of ``model`` with these ``values`` in its layers."""
    layers = (model.embedding, *model.filters, model.output)
    parts = np.split(values, np.cumsum([layer.size for layer in layers])[:-1])
    embedding, *filters, output = (part.reshape(layer.shape).astype(layer.dtype) for part, layer in zip(parts, layers, strict=True))
    return model._replace(embedding=embedding, filters=filters, output=output)


def _learn_blocks(blocks: DataFrame, model: ToxicityModel, steps: int) -> ToxicityModel:
    """Train ``model`` on each block of ``blocks (block, hash, toxic, text)`` and move every value by its mean change.

    A block takes at least so many ``steps``, and more if all its texts need them to have a turn.
    The mean is over the blocks that changed the value, since few blocks may hold a rare word.
    """
    shared = blocks.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 3):
            rows, starts = _word_rows(batch.column(3), shared.value.slots, shared.value.prints)
            words = pa.ListArray.from_arrays(pa.array(np.append(starts, len(rows)), pa.int32()), pa.array(rows))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], words], names=["block", "hash", "toxic", "words"])

    def learn(block: pa.Table) -> pa.Table:
        block = block.sort_by("hash")
        words, label = block.column("words").combine_chunks(), block.column("toxic").to_numpy()
        size = words.value_lengths().to_numpy()
        before = _layers(shared.value)
        own = _with_layers(shared.value, before)
        turns = max(steps, -(-int(np.bincount(label).max()) // (BATCH // 2)))
        _learn(own, words.flatten().to_numpy(), np.cumsum(size) - size, label, np.random.default_rng(7), turns)
        change = _layers(own) - before
        at = np.flatnonzero(change)
        return pa.table({"at": at, "change": change[at]})

    encoded = blocks.select("block", "hash", "toxic", "text").mapInArrow(encode, "block long, hash long, toxic int, words array<int>")
    changes = encoded.groupBy("block").applyInArrow(learn, "at long, change double")
    mean = changes.groupBy("at").agg(F.avg("change").alias("change")).toPandas()
    values = _layers(model)
    values[mean["at"]] += mean["change"]
    return _with_layers(model, values)


def _count_responses(texts: DataFrame, model: ToxicityModel) -> pd.DataFrame:
    """How many of ``texts (text, toxic)`` have each ``value`` (to two decimals), guessed ``language`` and label ``toxic``."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def respond(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            value, language = _responses(batch.column(0), shared.value)
            yield pa.RecordBatch.from_arrays([pa.array(np.round(value, 2)), pa.array(language), batch.column(1)], names=["value", "language", "toxic"])

    found = texts.select("text", "toxic").mapInArrow(respond, "value double, language long, toxic int")
    return found.groupBy("value", "language", "toxic").agg(F.count("*").alias("texts")).toPandas().sort_values(["value", "language", "toxic"])


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, block_bytes: int = BLOCK_BYTES, steps: int = STEPS) -> ToxicityModel:
    """A model from all texts of ``docs (doc_id, text, lang)`` with a value in ``labels (doc_id, toxic)``, 0 or 1.

    Four fifths of the texts train the layers, in blocks of about ``block_bytes``: the first block
    turns random values into a start that all blocks share, so that their mean makes
    sense.  The last fifth calibrates the languages.  Every word of every text counts for
    the vocabulary and the languages.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int")).where("toxic in (0, 1)")
    positive = labels.agg(F.avg("toxic")).first()[0]
    positive = 0.5 if positive is None else float(positive)
    docs = docs.select("doc_id", "text", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"))
    texts = labelled_texts(docs, "toxic", labels, "lang")
    kinds = texts.groupBy("lang", "toxic").agg(F.count("*").alias("texts"), F.sum(F.octet_length("text")).alias("bytes")).toPandas()
    names = sorted(set(kinds["lang"])) or [""]
    clean, toxic = (int(kinds["texts"][kinds["toxic"] == k].sum()) for k in (0, 1))
    words = _count_all(texts, names, clean, toxic)
    model = _untrained(words["word"].to_numpy(np.int64), words["texts"].to_numpy(), words.iloc[:, 2:].to_numpy(float).T, positive)
    if not clean or not toxic:
        return model

    apart = F.pmod("hash", F.lit(5)) == 0
    count = int(0.8 * kinds["bytes"].sum() // block_bytes) + 1
    shares = [min(count, -(-count * BLOCK_TEXTS // n)) for n in (clean, toxic)]
    share = F.explode(F.sequence(F.lit(0), F.when(F.col("toxic") == 1, shares[1] - 1).otherwise(shares[0] - 1)))
    blocks = texts.where(~apart).withColumn("share", share).withColumn("block", F.pmod(F.pmod(F.xxhash64("hash"), F.lit(count)) + F.col("share"), F.lit(count)))
    model = _learn_blocks(blocks.where("block = 0"), model, steps)
    if count > 1:
        model = _learn_blocks(blocks, model, 0)
    found = _count_responses(texts.where(apart), model)
    value, language, label, number = (found[c].to_numpy() for c in ("value", "language", "toxic", "texts"))
    return model._replace(calibration=_calibrate(value, language, label, number, model, toxic / (clean + toxic)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per row of ``docs (doc_id, text)``: ``doc_id, score``, the probability that the text is toxic.

    A text without words gets the share of toxic documents among the labelled ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> list[pa.Array]:
        value, language = _responses(texts, shared.value)
        line = shared.value.calibration[language]
        words = np.diff(hashed_words(texts, ALPHANUMERIC).first)
        return [pa.array(np.where(words > 0, _chance(line[:, 0] * value + line[:, 1]), shared.value.empty))]

    return map_texts(docs, "score double", score)
