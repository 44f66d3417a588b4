"""Batch byte-pair encoding (BPE) of words, using a trie to share work across common prefixes.

Dropping the last token of a BPE encoding leaves the encoding of the remaining prefix. A word's encoding can therefore
be reconstructed from the *last token* of each of its prefixes, which is computed once per trie node.
"""

from collections.abc import Iterable, Iterator
from struct import pack

from schemewatch.llm.vocabulary import Vocabulary


def _build_trie(words: Iterable[bytes]) -> dict:
    """Build nested dicts keyed by the next byte (b"" at end of word). A single-word subtree is stored as the word."""
    root = {}
    for word in words:
        node, depth = root, 0
        while (child := node.setdefault(edge := word[depth : depth + 1], word)) != word:
            depth += 1
            if isinstance(child, bytes):
                child = node[edge] = {child[depth : depth + 1]: child}
            node = child
    return root


class TrieEncoder:
    def __init__(self, vocabulary: Vocabulary) -> None:
        vocab_size = len(vocabulary.ids)
        self._packed_ids = [pack("<I", token_id) for token_id in vocabulary.ids]
        self._lengths = list(map(len, vocabulary.contents))
        # For each token, a mapping from left neighbour to merged token.
        self._merged_with = [{} for _ in range(vocab_size)]
        # For each token, the right spine of its merge tree as (token, rank of the merge that consumes it) pairs.
        self._right_ends = [((byte, vocab_size),) for byte in range(256)]
        for token, (left, right) in enumerate(vocabulary.merges, start=256):
            self._merged_with[right][left] = token
            self._right_ends.append(
                (*self._right_ends[right][:-1], (right, token), (token, vocab_size))
            )

    def _advance(self, last_tokens: list[int], suffix: bytes) -> None:
        """Extend `last_tokens` with one token per byte of `suffix`.

        The prefix is encoded independently until a merge crosses the boundary. The new token merges with the first
        token on the prefix's right spine that is not consumed by an earlier merge, and the boundary moves left.
        """
        merged_with = self._merged_with
        right_ends = self._right_ends
        lengths = self._lengths
        for token in suffix:
            boundary = len(last_tokens)
            while boundary and (merges := merged_with[token]):
                for left, consumed_rank in right_ends[last_tokens[boundary - 1]]:
                    if left in merges and merges[left] < consumed_rank:
                        token = merges[left]
                        boundary = boundary - lengths[left]
                        break
                else:
                    break
            last_tokens.append(token)

    def _read_back(self, last_tokens: list[int]) -> bytes:
        ids, end = [], len(last_tokens)
        while end:
            token = last_tokens[end - 1]
            ids.append(self._packed_ids[token])
            end -= self._lengths[token]
        return b"".join(reversed(ids))

    def encode(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Yield each distinct word with its token ids as little-endian uint32. Runs in time linear in the trie size."""
        last_tokens = []
        stack = [(0, b"", _build_trie(words))]
        while stack:
            depth, edge, node = stack.pop()
            del last_tokens[depth:]
            if isinstance(node, bytes):
                self._advance(last_tokens, node[depth:])
                yield node, self._read_back(last_tokens)
            else:
                self._advance(last_tokens, edge)
                stack += [(len(last_tokens), *branch) for branch in node.items()]
