"""Token counts of a unigram tokenizer, without building the tokens.

The Aho-Corasick automaton lists every vocabulary piece that ends at each
character.  Dynamic programming carries the best score up to that character and
the number of pieces on that path.  Of equal scores the path whose last piece
starts first wins, as in the tokenizer itself.  Characters outside the vocabulary
count as their UTF-8 bytes.
"""

from __future__ import annotations

import os
import re

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from quotelake.llm.rows import map_texts

#: How a space appears in vocabulary pieces.
SPACE = "▁"
#: What a character outside the vocabulary scores below the worst piece.
UNKNOWN_PENALTY = 10.0
_REMEMBERED = 300_000


class UnigramCounter:
    """Counts the pieces of the best segmentation under a vocabulary of scored pieces."""

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.unknown = min(pieces.values()) - UNKNOWN_PENALTY
        #: No piece continues past a space, so words can be counted one by one.
        self.by_word = not any(SPACE in piece.lstrip(SPACE) for piece in pieces)
        self._prepare()

    def _prepare(self) -> None:
        self.automaton = ahocorasick.Automaton()
        for piece, score in self.pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.recent: dict[str, int] = {}

    def __getstate__(self) -> dict:
        return {"pieces": self.pieces, "unknown": self.unknown, "by_word": self.by_word}

    def __setstate__(self, state: dict) -> None:
        self.__dict__ |= state
        self._prepare()

    def best_count(self, part: str) -> int:
        """Pieces of the best segmentation of a text in which spaces are already replaced."""
        size = len(part)
        best, count = [0.0] + [None] * size, [0] * (size + 1)
        filled = 0

        def fill(to: int) -> None:
            for end in range(filled + 1, to + 1):
                character = part[end - 1]
                if character not in self.pieces:
                    score = best[end - 1] + self.unknown
                    if best[end] is None or score > best[end]:
                        best[end], count[end] = score, count[end - 1] + len(character.encode())

        for last, (length, worth) in self.automaton.iter(part):
            end = last + 1
            if end - 1 > filled:
                fill(end - 1)
                filled = end - 1
            score = best[end - length] + worth
            if best[end] is None or score > best[end]:
                best[end], count[end] = score, count[end - length] + 1
        fill(size)
        return count[size]

    def count(self, text: str | None) -> int:
        """Tokens of a whole text, which starts with an added space; null and empty have none."""
        if not text:
            return 0
        text = SPACE + text.replace(" ", SPACE)
        if not self.by_word:
            return self.best_count(text)
        total, recent = 0, self.recent
        for word in re.findall(f"{SPACE}+[^{SPACE}]*", text):
            pieces = recent.get(word)
            if pieces is None:
                if len(recent) >= _REMEMBERED:
                    recent.clear()
                pieces = recent[word] = self.best_count(word)
            total += pieces
        return total


def load_pieces(path: str | None = None) -> dict[str, float]:
    """Ordinary pieces and scores of a sentencepiece model; by default that of the folder TOKENIZER_DIR."""
    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ordinary = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return {model.id_to_piece(i): model.get_score(i) for i in ordinary}


def count_tokens(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id`` and ``n_tokens`` for every row of ``docs (doc_id, text)``.

    The vocabulary is read once, where the job starts, and sent to the tasks.
    """
    counter = docs.sparkSession.sparkContext.broadcast(UnigramCounter(load_pieces(path)))
    return map_texts(docs, "n_tokens long", lambda texts: [pa.array([counter.value.count(t) for t in texts.to_pylist()], pa.int64())])
