"""A byte-level BPE vocabulary, read from a file in the format of the `tokenizers` library."""

import json
from dataclasses import dataclass
from itertools import count
from pathlib import Path

# Options that would make a tokenizer encode differently from plain byte-level BPE.
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_SPECIAL_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def _bytes_to_unicode() -> list[str]:
    """Return the byte-to-character table: visible Latin-1 bytes map to themselves, the rest to U+0100 onwards."""
    substitutes = map(chr, count(0x100))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens indexed by rank: the 256 bytes, then one per merge in order. `ids` maps ranks to the file's ids."""

    ids: list[int]
    contents: list[bytes]
    merges: list[tuple[int, int]]
    specials: dict[str, int]

    @classmethod
    def from_file(cls, path: str | Path) -> "Vocabulary":
        """Load a plain byte-level BPE vocabulary. Raise ValueError for any other kind of tokenizer."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config.get("pre_tokenizer") or {}
        added_tokens = config.get("added_tokens", [])
        tokenizer_type = (
            model.get("type"),
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        )
        options = [
            config.get("normalizer"),
            pre_tokenizer.get("add_prefix_space"),
            *map(model.get, _MODEL_OPTIONS),
        ]
        options += [
            token.get(option)
            for token in added_tokens
            for option in _SPECIAL_TOKEN_OPTIONS
        ]
        if tokenizer_type != ("BPE", "ByteLevel", True) or any(options):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

        ranks = {token: rank for rank, token in enumerate(_bytes_to_unicode())}
        contents = [bytes([byte]) for byte in range(256)]
        merges = []
        for merge in model["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left not in ranks or right not in ranks or left + right in ranks:
                raise ValueError(
                    f"in {path}, merge {merge!r} does not make a new token from older ones"
                )
            ranks[left + right] = len(ranks)
            merges.append((ranks[left], ranks[right]))
            contents.append(contents[ranks[left]] + contents[ranks[right]])
        ids = [model["vocab"][token] for token in ranks]
        return cls(
            ids,
            contents,
            merges,
            {token["content"]: token["id"] for token in added_tokens},
        )

    def contents_by_id(self) -> list[bytes]:
        bytes_by_id = dict(zip(self.ids, self.contents, strict=True))
        bytes_by_id |= {
            token_id: text.encode() for text, token_id in self.specials.items()
        }
        return [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ]
