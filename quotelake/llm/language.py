"""Language of documents, word by word: a linear-chain conditional random field.

Every word gets a label, so a document may switch between languages.  A word's
score for each language adds learned weights of its byte n-grams, its affixes
and the word itself (the lexicon), all hashed into one table.  Learned
transitions say how seldom neighbouring words differ.  Forward-backward gives each word's
probabilities, and a document's language is the one with most of its
bytes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.crf import forward_backward
from quotelake.llm.rows import keep_rows, map_texts
from quotelake.llm.sample import labelled_sample
from quotelake.llm.text import BLOCK, LOWER, range_hashes, utf8, word_ranges

UNDETERMINED = "und"
#: Training documents per language.
SAMPLE = 100
TABLE_BITS = 17
EPOCHS = 8
#: Documents whose best language holds less than this share of their bytes are rejected from a corpus.
LEAST_SHARE = 0.3
#: A trigram is known if the training texts hold it this often.
KNOWN_FROM = 2
#: Known trigrams that every text gets besides its own, so that a few odd words don't reject a short one.
GIVEN = 50

_WORD = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])
_FOLD = np.frombuffer(LOWER, np.uint8).astype(np.uint32)
_LETTER = r"\p{L}"


class LanguageModel(NamedTuple):
    """Languages, feature weights (table x languages), log transitions, known trigrams, and the least share of them in a known language."""

    languages: list[str]
    weights: np.ndarray
    transition: np.ndarray
    known: np.ndarray
    least_known: float


def _slot(values: np.ndarray, salt: int) -> np.ndarray:
    return ((values * np.uint32(0x9E3779B1) + np.uint32(salt * 0x85EBCA6B & 0xFFFFFFFF)) * np.uint32(0xC2B2AE35)) >> np.uint32(32 - TABLE_BITS)


def _features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Table rows of the trigrams around every byte, the words those bytes belong to, and rows of affixes and words."""
    low, high = int(starts[0]), int(ends[-1])
    code = np.full(high - low + 2, 32, np.uint32)
    code[1:-1] = _FOLD[data[low:high]]
    code[1:-1][~_WORD[data[low:high]]] = 32
    grams = _slot(code[:-2] << np.uint32(16) | code[1:-1] << np.uint32(8) | code[2:], 1)
    a, b = starts - low + 1, ends - low + 1
    size = np.minimum(b - a, 4)
    front = code[a] | code[np.minimum(a + 1, b - 1)] << np.uint32(8) | code[np.minimum(a + 2, b - 1)] << np.uint32(16) | size.astype(np.uint32) << np.uint32(24)
    back = code[b - 1] | code[np.maximum(b - 2, a)] << np.uint32(8) | code[np.maximum(b - 3, a)] << np.uint32(16) | size.astype(np.uint32) << np.uint32(24)
    word = (range_hashes(data, starts, ends) >> np.uint64(32)).astype(np.uint32)
    return grams, starts - low, np.stack([_slot(front, 2), _slot(back, 3), _slot(word, 4)])


def word_scores(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Log score of every word in every language, a block of text at a time."""
    out = np.empty((len(starts), weights.shape[1]), np.float32)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK, "right")))
        grams, first, whole = _features(data, starts[at:to], ends[at:to])
        spans = np.stack([first, ends[at:to] - starts[at]], axis=1).ravel()
        grams = np.append(grams, 0)
        for label, weight in enumerate(weights.T):
            out[at:to, label] = np.add.reduceat(weight[grams], spans)[::2] + weight[whole].sum(axis=0)
        at = to
    return out


def train(sample: pd.DataFrame) -> LanguageModel:
    """Fit weights and transitions to ``text, lang`` rows by the gradient of the chain's likelihood.

    The first epochs take each word to be in its document's language.  Then the
    model labels the words of the sample itself, among all languages but with a
    prior for the document's own, so that switches inside documents teach the
    transitions.
    """
    languages = sorted(sample["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((1 << TABLE_BITS, 0), np.float32), np.zeros((0, 0)), np.zeros(1 << TABLE_BITS, bool), 0.0)
    data, offsets = utf8(pa.array(sample["text"]))
    starts, ends = word_ranges(data, offsets, _WORD)
    labels = len(languages)
    weights = np.zeros((1 << TABLE_BITS, labels), np.float32, order="F")
    transition = np.where(np.eye(labels, dtype=bool), 0.0, -3.0)
    if not len(starts):
        return LanguageModel(languages, weights, transition, np.zeros(1 << TABLE_BITS, bool), 0.0)
    document = np.searchsorted(offsets, starts, "right") - 1
    own = np.searchsorted(languages, sample["lang"].to_numpy())[document]
    first = np.append(True, document[1:] != document[:-1])
    grams, begin, whole = _features(data, starts, ends)
    word_of = np.repeat(np.arange(len(starts)), ends - starts)
    grams = grams[np.repeat(begin - np.append(0, np.cumsum(ends - starts)[:-1]), ends - starts) + np.arange(len(word_of))]
    rows = np.concatenate([grams, *whole])
    words = np.concatenate([word_of, *[np.arange(len(starts))] * len(whole)])
    scale = 1.0 / np.sqrt(1.0 + np.bincount(rows, minlength=len(weights)))
    target = np.eye(labels)[own]
    prior = 3.0 * target
    for epoch in range(EPOCHS):
        scores = word_scores(data, starts, ends, weights)
        chain = forward_backward(scores, first, transition)
        if epoch >= EPOCHS // 2:
            wanted = forward_backward(scores + prior, first, transition)
            target, pairs = wanted.marginals, wanted.transitions
            transition = np.log((pairs + 1.0) / (pairs + 1.0).sum(axis=1, keepdims=True))
        slope = target - chain.marginals if epoch else target - 1.0 / labels
        for label in range(labels):
            weights[:, label] += 0.3 * scale * np.bincount(rows, slope[words, label], len(weights))
    # How much of a text is known in a language that others taught: the lowest share among every fifth text.
    apart = document[word_of] % 5 == 0
    taught = np.bincount(grams[~apart], minlength=len(weights)) >= KNOWN_FROM
    shares = known_share(data, starts, ends, document, len(sample), taught)[np.unique(document[document % 5 == 0])]
    known = np.bincount(grams, minlength=len(weights)) >= KNOWN_FROM
    return LanguageModel(languages, weights, transition, known, 0.9 * float(shares.min(initial=1.0)))


def known_share(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, document: np.ndarray, documents: int, known: np.ndarray) -> np.ndarray:
    """The share of each document's trigrams that are ``known``, with :data:`GIVEN` more."""
    found = np.zeros(len(starts))
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK, "right")))
        grams, first, _ = _features(data, starts[at:to], ends[at:to])
        total = np.append(0, np.cumsum(known[grams]))
        found[at:to] = total[ends[at:to] - starts[at]] - total[first]
        at = to
    return (np.bincount(document, found, documents) + GIVEN) / (np.bincount(document, ends - starts, documents) + GIVEN)


def language_shares(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """For every text the share of its word bytes in each language; all zero without words."""
    data, offsets = utf8(texts)
    starts, ends = word_ranges(data, offsets, _WORD)
    shares = np.zeros((len(texts), len(model.languages)))
    if len(starts) and model.languages:
        document = np.searchsorted(offsets, starts, "right") - 1
        first = np.append(True, document[1:] != document[:-1])
        chain = forward_backward(word_scores(data, starts, ends, model.weights), first, model.transition)
        length = (ends - starts).astype(float)
        for label in range(len(model.languages)):
            shares[:, label] = np.bincount(document, length * chain.marginals[:, label], len(texts))
        shares /= np.maximum(1.0, np.bincount(document, length, len(texts)))[:, None]
    return shares


def fit_language_model(labelled: DataFrame, per_language: int = SAMPLE) -> LanguageModel:
    """A model from up to ``per_language`` texts of each value of ``lang`` in ``labelled (text, lang)``."""
    return train(labelled_sample(labelled.select("text", F.col("lang").cast("string")), "lang", per_language))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row of ``docs (doc_id, text)``: ``doc_id, lang_pred, score``.

    ``score`` is the predicted language's share of the text.  A text that is
    null or has no letter is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> list[pa.Array]:
        shares = language_shares(texts, shared.value)
        if not shared.value.languages:
            return [pa.array([UNDETERMINED] * len(texts)), pa.array(np.zeros(len(texts)))]
        return [pa.array(np.array(shared.value.languages, object)[shares.argmax(axis=1)], pa.string()), pa.array(shares.max(axis=1))]

    lettered = docs.select("doc_id", F.when(F.col("text").rlike(_LETTER), F.col("text")).alias("text"))
    found = map_texts(lettered, "lang_pred string, score double", predict)
    return found.withColumn("lang_pred", F.when(F.col("score") > 0, F.col("lang_pred")).otherwise(UNDETERMINED))


def with_known_language(docs: DataFrame, model: LanguageModel, least_share: float = LEAST_SHARE) -> DataFrame:
    """The rows of ``docs`` in one of the model's languages, with all their columns.

    One language must hold at least ``least_share`` of a text, and the text must be made of letter
    sequences that the model knows about as well as those of its own languages.  Null
    and empty texts and those without letters go.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def known(texts: pa.Array) -> pa.Array:
        clear = language_shares(texts, shared.value).max(axis=1, initial=0.0) >= least_share
        data, offsets = utf8(texts)
        starts, ends = word_ranges(data, offsets, _WORD)
        document = np.searchsorted(offsets, starts, "right") - 1
        return pa.array(clear & (known_share(data, starts, ends, document, len(texts), shared.value.known) >= shared.value.least_known))

    return keep_rows(docs.where(F.col("text").rlike(_LETTER)), known)
