"""Token counts that follow edits without encoding the whole text again.

A text is cut into leaves of whole pre-tokens. A tree of sums over the leaves holds characters and
tokens, so an edit finds its leaves from the root down, encodes only them with as much beside
them as the change can affect, and corrects the sums on the way up.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakless.llm.bpe import RANK_FILE, STRETCH, Codec, codec, read_ranks
from leakless.llm.common import row_function

#: Stretches of white space and word in one leaf, and the number beyond which an edited leaf is cut again.
LEAF_STRETCHES, MOST_STRETCHES = 32, 64


class CountedText:
    """A text with the token count of each leaf and a binary tree of their sums."""

    def __init__(self, text: str | None, own: Codec):
        self._codec = own
        self.leaves, tokens = self._cut(text or "")
        self._build(tokens)
        self.encoded_chars = 0

    def _cut(self, text: str) -> tuple[list[str], list[int]]:
        """A text as leaves with their token counts; one empty leaf for an empty text."""
        stretches = STRETCH.findall(text)
        ids = self._codec.encode_stretches(stretches)
        starts = range(0, len(stretches), LEAF_STRETCHES)
        return (["".join(stretches[i:i + LEAF_STRETCHES]) for i in starts] or [""],
                [sum(map(len, ids[i:i + LEAF_STRETCHES])) // 4 for i in starts] or [0])

    def _build(self, tokens: list[int]) -> None:
        """Sums over the leaves, level by level."""
        level = np.zeros((1 << (len(self.leaves) - 1).bit_length(), 2), np.int64)
        level[: len(self.leaves)] = np.stack([list(map(len, self.leaves)), tokens], axis=1)
        self._levels = [level]  # leaves first, the root last
        while len(level) > 1:
            level = level[0::2] + level[1::2]
            self._levels.append(level)

    @property
    def n_chars(self) -> int:
        return int(self._levels[-1][0, 0])

    @property
    def n_tokens(self) -> int:
        return int(self._levels[-1][0, 1])

    def text(self) -> str:
        return "".join(self.leaves)

    def _leaf_at(self, offset: int) -> tuple[int, int]:
        """The leaf that holds a character offset (the last one with text for the end), and where the leaf starts."""
        at, start = 0, 0
        for level in reversed(self._levels[:-1]):
            at *= 2
            left = int(level[at, 0])
            if offset - start >= left and (at + 1 < len(level) and level[at + 1, 0] > 0):
                start, at = start + left, at + 1
        return at, start

    def _put(self, leaf: int, text: str, tokens: int) -> None:
        self.leaves[leaf] = text
        change = np.array([len(text), tokens]) - self._levels[0][leaf]
        for level in self._levels:
            level[leaf] += change
            leaf //= 2

    def replace(self, start: int, end: int, text: str | None) -> int:
        """Replace characters ``start`` to ``end`` (clipped to the text) and return the new token count.

        Leaves are joined to the edited one until the border on either side stands between a character
        and white space, where no pre-token can cross. A leaf that has grown too long is cut and the tree
        built anew, from known counts, so that many edits in one place stay cheap.
        """
        start = min(max(start, 0), self.n_chars)
        end = min(max(end, start), self.n_chars)
        first, offset = self._leaf_at(start)
        last, last_start = self._leaf_at(end)
        touched = "".join(self.leaves[first:last + 1])
        touched = touched[: start - offset] + (text or "") + touched[end - offset:]
        while first > 0 and not self._border(self._last_char(first), touched[:1]):
            first -= 1
            touched = self.leaves[first] + touched
        while last + 1 < len(self.leaves) and not self._border(touched[-1:], self._next_char(last)):
            last += 1
            touched += self.leaves[last]
        self.encoded_chars += len(touched)
        pieces, tokens = self._cut(touched)
        if len(pieces) * LEAF_STRETCHES > MOST_STRETCHES:
            known = self._levels[0][: len(self.leaves), 1].tolist()
            self.leaves[first:last + 1] = pieces
            self._build(known[:first] + tokens + known[last + 1:])
            return self.n_tokens
        self._put(first, touched, sum(tokens))
        for leaf in range(first + 1, last + 1):
            self._put(leaf, "", 0)
        return self.n_tokens

    def _last_char(self, leaf: int) -> str:
        """The character before a leaf, which may follow emptied ones."""
        return next((self.leaves[i][-1] for i in range(leaf - 1, -1, -1) if self.leaves[i]), "")

    def _next_char(self, leaf: int) -> str:
        return next((self.leaves[i][0] for i in range(leaf + 1, len(self.leaves)) if self.leaves[i]), "")

    @staticmethod
    def _border(before: str, after: str) -> bool:
        """Whether no pre-token can cross: at an end of the text, or where white space follows another character."""
        return not before or not after or len(STRETCH.findall(before + after)) == 2 and not before.isspace()


def count_edited_tokens(docs: DataFrame, edits_col: str = "edits", text_col: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """Every column of ``docs`` plus ``counts``: tokens before and after the edits, after each of them, and characters encoded again.

    ``edits`` is an array of ``struct<start, end, text>``: 0-based character offsets into the text as the
    edits before left it, and what replaces them. Null texts and null edit lists count as empty; an edit
    that is null, or has a null offset, changes nothing. A column named ``counts`` is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tuple(read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))))

    def start():
        own = codec(sent.value)

        def work(text, edits):
            counted = CountedText(text, own)
            before, steps = counted.n_tokens, []
            for edit in edits or []:
                known = edit and edit["start"] is not None and edit["end"] is not None
                steps.append(counted.replace(edit["start"], edit["end"], edit["text"]) if known else counted.n_tokens)
            return before, counted.n_tokens, steps, counted.n_chars, counted.encoded_chars

        return work

    returns = "n_tokens long, n_tokens_edited long, n_tokens_steps array<long>, n_chars_edited long, n_chars_encoded_again long"
    return docs.withColumn("counts", row_function(start, returns)(F.col(text_col), F.col(edits_col)))
