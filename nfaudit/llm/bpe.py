"""Byte-pair encoding and decoding as streams with constant memory.

The encoder takes a text in pieces and gives out tokens as soon as no later
text can change them.  How far back later text can reach follows from the
merge list alone (``sufficient_lookahead``): a merge across the end of what
has been read frees or takes one token to its left, which can only alter a
merge of higher rank there, and so on along a chain of rising ranks.  The
longest such chain, in bytes, bounds what has to be held back.

The decoder turns tokens into bytes and bytes into text with a state machine
that keeps an unfinished character until its remaining bytes arrive.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from nfaudit.llm.common import per_row, table

#: How a text is split before merging: contractions, letters, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
#: Characters read before tokens are given out.
PIECE = 1 << 16

RESULT = pa.schema([
    ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string()),
])


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file: itself, or the next free one from 256."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes before the end of a text beyond which text added later changes no token.

    ``reach[t]``: how far a change can have come when it frees or takes a token
    ``t``.  The merge (left, right) hands a change on if ``right`` begins with
    such a token, and then moves it by the length of ``left``.
    """
    reach: dict[bytes, int] = {}
    first: dict[bytes, bytes] = {}
    for left, right in merges:
        before, part = reach.get(right, 0), right
        while part in first:
            part = first[part]
            before = max(before, reach.get(part, 0))
        reach[left] = max(reach.get(left, 0), before + len(left))
        first.setdefault(left + right, left)
    return max(reach.values(), default=0)


class Vocabulary:
    """A byte-level vocabulary, from the text of its JSON file."""

    def __init__(self, source: str):
        told = json.loads(source)
        letters = byte_letters()
        spell = lambda token: bytes(letters[c] for c in token)
        self.special = {t["content"]: t["id"] for t in told["added_tokens"]}
        ranks = {spell(t): i for t, i in told["model"]["vocab"].items() if t not in self.special}
        merges = [tuple(map(spell, m.split(" ") if isinstance(m, str) else m)) for m in told["model"]["merges"]]
        made = [ranks[left + right] for left, right in merges]
        if made != sorted(made):
            raise ValueError("the ids of merged tokens must rise in the order of the merge list")
        self.lookahead = sufficient_lookahead(merges) + max(map(len, self.special), default=0) + 4
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.special)
        self.bytes_of = {i: t for t, i in ranks.items()} | {i: t.encode() for t, i in self.special.items()}

    def encode_whole(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all")


def may_cut(text: bytes, at: int) -> bool:
    """Whether the text from ``at`` on splits as it does within the whole: no character or contraction is torn or made there."""
    if at < len(text) and text[at] & 0xC0 == 0x80:
        return False
    for start in (at - 2, at - 1):
        if start >= 0 and (found := CONTRACTION.match(text, start)) and found.end() > at:
            return False
    if CONTRACTION.match(text, at):
        return text[max(0, at - 1):at].isalnum()
    return True


def encode(pieces: Iterable[str], vocabulary: Vocabulary) -> Iterator[np.ndarray]:
    """Token ids of the joined pieces, given out once later pieces can't change them."""
    held = ""
    for piece in pieces:
        if held:
            ids = vocabulary.encode_whole(held)
            raw = held.encode()
            ends = np.cumsum([len(vocabulary.bytes_of[i]) for i in ids.tolist()])
            stable = int(np.searchsorted(ends, len(raw) - vocabulary.lookahead, side="right"))
            while stable and not may_cut(raw, int(ends[stable - 1])):
                stable -= 1
            if stable:
                yield ids[:stable]
                held = raw[int(ends[stable - 1]):].decode()
        held += piece
    if held:
        yield vocabulary.encode_whole(held)


def decode(ids: Iterable[np.ndarray], vocabulary: Vocabulary) -> Iterator[str]:
    """The text of the tokens, piece by piece; bytes that form no character become U+FFFD."""
    state = codecs.getincrementaldecoder("utf-8")("replace")
    for some in ids:
        yield state.decode(b"".join(map(vocabulary.bytes_of.__getitem__, some.tolist())))
    yield state.decode(b"", final=True)


def pieces_of(text: str, size: int = PIECE) -> Iterator[str]:
    return (text[i:i + size] for i in range(0, len(text), size))


def round_trip_digests(docs: DataFrame, vocabulary_json: str) -> DataFrame:
    """Encode every text, decode its tokens again, and give both streams' digests.

    ``vocabulary_json`` is the content of the vocabulary file.  A null text
    counts as empty: no tokens, and the digests of nothing.  Repeated rows are
    encoded each for itself; columns besides ``doc_id`` and ``text`` are not read.
    """
    loaded: list[Vocabulary] = []

    def row(doc_id, text):
        if not loaded:
            loaded.append(Vocabulary(vocabulary_json))
        count, of_ids, of_text = 0, hashlib.sha256(), hashlib.sha256()

        def counted():
            nonlocal count
            for ids in encode(pieces_of(text or ""), loaded[0]):
                count += len(ids)
                of_ids.update(ids.astype("<u4").tobytes())
                yield ids

        for piece in decode(counted(), loaded[0]):
            of_text.update(piece.encode())
        return doc_id, count, of_ids.hexdigest(), of_text.hexdigest()

    return docs.select("doc_id", "text").mapInArrow(
        per_row(["doc_id", "text"], RESULT, row),
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
    )


def vocabulary_file(folder: str | None = None) -> str:
    """Content of ``byte_bpe_50k.json`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, with digests that show whether decoding gives the text back."""
    return round_trip_digests(table(spark, tables_dir, "documents"), vocabulary_file())
