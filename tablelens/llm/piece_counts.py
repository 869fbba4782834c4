"""Token counts by greedy longest match, in one pass over each word.

The vocabulary becomes a trie. Where the trie ends, a failure link leads to the
node for what is left after the longest pieces have been taken off the front,
and says how many pieces that were. Counting a word's tokens is then one step
for each of its bytes and never builds a piece.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable

from pyspark.sql import DataFrame

from tablelens.llm.batches import map_column

#: Distinct words whose counts one Python worker remembers, and the longest such word in bytes.
REMEMBERED = 250_000
REMEMBERED_BYTES = 64
#: What a word without any match counts as: one unknown token.
UNKNOWN = 1


class PieceCounter:
    """Counts the pieces into which greedy longest match cuts a word.

    ``first`` are the pieces that may open a word, ``further`` those that may
    follow, or open a word that none of ``first`` fits. A word that cannot be cut to
    its end counts as one unknown token.
    """

    def __init__(self, first: Iterable[bytes], further: Iterable[bytes]):
        self.children: list[dict[int, int]] = [{}, {}]
        whole = [False, False]  # node 0 opens a word, node 1 stands after a piece
        for root, pieces in ((0, first), (1, further)):
            for piece in filter(None, pieces):
                node = root
                for byte in piece:
                    if byte not in self.children[node]:
                        self.children[node][byte] = len(self.children)
                        self.children.append({})
                        whole.append(False)
                    node = self.children[node][byte]
                whole[node] = True
        self.link: list[int | None] = [None] * len(self.children)
        self.link[0] = 1  # a word that no opening piece fits begins with a further one
        self.popped = [0] * len(self.children)
        waiting = deque([0, 1])
        while waiting:
            parent = waiting.popleft()
            for byte, node in self.children[parent].items():
                if whole[node]:
                    self.link[node], self.popped[node] = 1, 1
                else:
                    popped, at = self.popped[parent], self.link[parent]
                    while at is not None and byte not in self.children[at]:
                        popped, at = popped + self.popped[at], self.link[at]
                    if at is not None:
                        self.link[node], self.popped[node] = self.children[at][byte], popped
                waiting.append(node)

    def count(self, word: bytes) -> int:
        children, link, popped = self.children, self.link, self.popped
        node: int | None = 0
        total = 0
        for byte in word:
            while (step := children[node].get(byte)) is None:
                total += popped[node]
                node = link[node]
                if node is None:
                    return UNKNOWN
            node = step
        while node != 1:
            total += popped[node]
            node = link[node]
            if node is None:
                return UNKNOWN if word else 0
        return total


def count_tokens(docs: DataFrame, tokens: list[bytes], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How many words and word pieces each document has.

    ``tokens`` is a vocabulary in which pieces that open a word begin with a space; all others may follow. Words
    are the runs between ASCII white space. Returns ``id_column``, ``n_words`` and ``n_tokens``. A null or empty
    text has neither; repeated rows each give a row; other columns are not read.
    """

    def make():
        counter = PieceCounter([t[1:] for t in tokens if t[:1] == b" "], [t for t in tokens if t[:1] != b" "])
        known: dict[bytes, int] = {}

        def count(word: bytes) -> int:
            n = counter.count(word)
            if len(word) <= REMEMBERED_BYTES and len(known) < REMEMBERED:
                known[word] = n
            return n

        def convert(texts: list) -> tuple:
            words = [(text or "").encode().split() for text in texts]
            return map(len, words), [sum([known.get(word) or count(word) for word in each]) for each in words]

        return convert

    return map_column(docs, text_column, make, "n_words long, n_tokens long", [id_column])
