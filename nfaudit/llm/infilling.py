"""Rearranges texts so that a model learns to fill in a missing middle.

A text is cut at two random token ranks.  To find the cuts, each text gets an
indexable skip list: the leaves are short stretches of its bytes, and every
link of an express lane carries how many tokens and how many code points it
skips.  Going down by these widths finds a rank after a few steps, and only
one leaf is looked at byte by byte, so very long texts need little memory.
"""

from __future__ import annotations

import hashlib
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nfaudit.llm.common import per_row, table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes of text under one leaf, and links of a lane under one link of the next.
LEAF = 1024
FANOUT = 16
#: Bytes looked at together while the leaves are measured.
_BLOCK = LEAF * 1024


class Lane(NamedTuple):
    """For each link, the tokens and code points that start in what it skips."""

    tokens: np.ndarray
    chars: np.ndarray


def starts(data: np.ndarray, after_letter: bool) -> tuple[np.ndarray, np.ndarray]:
    """Where tokens and where code points start in UTF-8 bytes; a token is a run of A to Z in any case or one other character."""
    letter = ((data | 0x20) - np.uint8(ord("a"))) < 26
    char = (data & 0xC0) != 0x80
    before = np.empty_like(letter)
    before[0], before[1:] = after_letter, letter[:-1]
    return char & ~(letter & before), char


def _after_letter(data: np.ndarray, place: int) -> bool:
    return place > 0 and chr(data[place - 1]) in "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lanes(data: np.ndarray) -> list[Lane]:
    """The skip list of a text that isn't empty, from its leaves up to one lane of at most ``FANOUT`` links."""
    parts = []
    for place in range(0, len(data), _BLOCK):
        token, char = starts(data[place:place + _BLOCK], _after_letter(data, place))
        edges = np.arange(0, len(token), LEAF)
        parts.append((np.add.reduceat(token, edges, dtype=np.int64), np.add.reduceat(char, edges, dtype=np.int64)))
    levels = [Lane(*map(np.concatenate, zip(*parts)))]
    while len(levels[-1].tokens) > FANOUT:
        edges = np.arange(0, len(levels[-1].tokens), FANOUT)
        levels.append(Lane(*(np.add.reduceat(widths, edges) for widths in levels[-1])))
    return levels


def locate(data: np.ndarray, levels: list[Lane], rank: int) -> tuple[int, int]:
    """Bytes and code points before the token with this rank, which counts from 0 and lies within the text."""
    link = tokens = chars = 0
    for lane in reversed(levels):
        link *= FANOUT
        while tokens + lane.tokens[link] <= rank:
            tokens += int(lane.tokens[link])
            chars += int(lane.chars[link])
            link += 1
    place = link * LEAF
    token, char = starts(data[place:place + LEAF], _after_letter(data, place))
    offset = int(np.flatnonzero(token)[rank - tokens])
    return place + offset, chars + int(np.count_nonzero(char[:offset]))


def rearrange(doc_id: int | None, text: str | None, seed: int, plain_percent: int, suffix_first_percent: int) -> tuple:
    """(n, form, prefix_chars, middle_chars, output) of one text; see ``fill_in_middle``."""
    text = text or ""
    raw = text.encode()
    data = np.frombuffer(raw, dtype=np.uint8)
    levels = lanes(data) if raw else []
    n = int(levels[-1].tokens.sum()) if raw else 0
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, plain, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or plain % 100 >= 100 - plain_percent:
        return n, "plain", None, None, text
    ranks = sorted((first % (n + 1), second % (n + 1)))
    (low, before), (high, until) = (locate(data, levels, r) if r < n else (len(raw), len(text)) for r in ranks)
    prefix, middle, suffix = raw[:low].decode(), raw[low:high].decode(), raw[high:].decode()
    if order % 100 < suffix_first_percent:
        return n, "spm", before, until - before, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", before, until - before, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Each text cut in three at random, with the middle moved to the end.

    Tokens are runs of the letters A to Z in any case and single other
    characters.  ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix
    first) or ``plain`` for a text left as it is: one text in ten, every empty
    one and every text that already contains a mark.  The draws depend only on
    ``seed`` and doc_id.  Returns ``doc_id``, ``n`` (tokens), ``form``,
    ``prefix_chars`` and ``middle_chars`` (code points; null for ``plain``) and
    ``output``.  A null text is an empty one, and rows without a doc_id share
    one draw.  Repeated rows are returned repeatedly; other columns are not read.
    """
    schema = pa.schema([
        ("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()),
        ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string()),
    ])

    def row(doc_id, text):
        return doc_id, *rearrange(doc_id, text, seed, plain_percent, suffix_first_percent)

    return docs.select("doc_id", "text").mapInArrow(
        per_row(["doc_id", "text"], schema, row),
        "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string",
    )


def original_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged; the marks stand nowhere else in it."""
    part = F.split(output, "|".join(map(re.escape, (PREFIX, SUFFIX, MIDDLE))))
    return (
        F.when(form == "psm", F.concat(part[1], part[3], part[2]))
        .when(form == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(output)
    )


def infilling_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document is cut for fill-in-the-middle training, with digests of the result and of the text rebuilt from it."""
    cut = fill_in_middle(table(spark, tables_dir, "documents"))
    return cut.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
