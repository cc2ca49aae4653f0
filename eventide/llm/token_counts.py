"""Token counts under a unigram tokenizer, without building the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word. The best
segmentation is then the path with the highest sum of scores, of which only the
score and the number of pieces are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.llm.words import WordMemo

MARK = "▁"  # stands for the blank before a word
UNKNOWN_PENALTY = 10.0


def read_pieces(model_file: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


class PieceCounter:
    """Counts the pieces of the best segmentation.

    Of segmentations that end alike with equal scores, the one whose last piece
    is longest wins, as in the unigram tokenizers. A character without a piece
    of its own costs ``UNKNOWN_PENALTY`` more than the worst piece and counts as
    its UTF-8 bytes, for which such vocabularies have fallback pieces."""

    def __init__(self, pieces: list[tuple[str, float]]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.memo = WordMemo(self.count_word)

    def count_word(self, word: str) -> int:
        """Pieces of one word, which begins with the mark for a blank."""
        best, count = [0.0] * (len(word) + 1), [0] * (len(word) + 1)
        done = 0  # all positions up to here have their best path

        def unknown(end: int) -> None:
            best[end] = best[end - 1] + self.unknown
            count[end] = count[end - 1] + len(word[end - 1].encode("utf-8", "replace"))

        single = True
        for last, (length, score) in self.automaton.iter(word):  # longest first at each end
            end = last + 1
            if end > done:
                if not single:
                    self._offer_unknown(best, count, word, done)
                for gap in range(done + 1, end):
                    unknown(gap)
                done, single = end, False
                best[end], count[end] = best[end - length] + score, count[end - length] + 1
            elif best[end - length] + score > best[end]:
                best[end], count[end] = best[end - length] + score, count[end - length] + 1
            single = single or length == 1
        if not single:
            self._offer_unknown(best, count, word, done)
        for gap in range(done + 1, len(word) + 1):
            unknown(gap)
        return count[-1]

    def _offer_unknown(self, best: list, count: list, word: str, end: int) -> None:
        if best[end - 1] + self.unknown > best[end]:
            best[end] = best[end - 1] + self.unknown
            count[end] = count[end - 1] + len(word[end - 1].encode("utf-8", "replace"))

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        words = text.replace(MARK, " ").split(" ")
        if not words[0]:
            del words[0]
        return sum(map(self.memo.__getitem__, [MARK + w for w in words]))


def token_count(model_file: str, text: str | Column = "text") -> Column:
    """Column with the number of tokens of each whole text; 0 for a null or empty
    one. The vocabulary is read once and travels with the job."""
    pieces = read_pieces(model_file)

    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PieceCounter(pieces)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count(text)
