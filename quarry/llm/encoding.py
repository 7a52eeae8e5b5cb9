"""Token ids of texts under a byte-level vocabulary file."""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken

from quarry.llm.token_counts import WORDS, byte_letters

END_ID = 1
# The split pattern runs out of stack on white space of about a million characters.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{100000,}")


class Encoder:
    """Ids of texts of any length and content."""

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int]):
        self.words = tiktoken.Encoding("words", pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens=special)
        self.piece = tiktoken.Encoding("piece", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
        self.special = tuple(special)

    def encode(self, text: str) -> list[int]:
        ids, at = [], 0
        for run in LONG_SPACE.finditer(text):
            # The last space before a word belongs to what follows.
            end = run.end() - (run.end() < len(text) and not text.startswith(self.special, run.end()))
            ids += self.words.encode(text[at : run.start()], allowed_special="all")
            ids += self.piece.encode(text[run.start() : end])
            at = end
        return ids + self.words.encode(text[at:], allowed_special="all")


def encoder(vocabulary: str) -> Encoder:
    """Encoder for the text of a byte-level vocabulary file whose ids follow its merge order."""
    model = json.loads(vocabulary)
    byte_of = {c: b for b, c in enumerate(byte_letters())}
    special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
    ranks = {bytes(byte_of[c] for c in word): i for word, i in model["model"]["vocab"].items() if word not in special}
    return Encoder(ranks, special)


def document_ids(encoding: Encoder, text: str | None) -> np.ndarray:
    """Ids of a whole text, then the end id; a null text is empty."""
    return np.append(np.array(encoding.encode(text or ""), np.uint32), np.uint32(END_ID))
