"""Language-model scores by Katz backoff over word pairs.

The model gives a word's probability after the word before it; a text's first
word follows the end of another text.  Counts are discounted after Good and
Turing.  What that frees after a word goes to the words never seen after it, in
proportion to their plain frequency; frequencies in turn leave a share for
unknown words.  For every word before, the probabilities of all words and the
unknown word sum to 1.

Neither the vocabulary nor the pairs have to fit one task.  Documents with nearby
ids form a block, which counts its own words and pairs first and sends each as a
hash to one of many shards.  Words are counted over all blocks and answered.
Pairs are counted over all blocks and scored where they are counted, so only sums
for each text come back.  The pairs of a frequent word are spread over several
shards.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nfaudit.llm.common import id_remainder, table
from nfaudit.storage import checkpointed

#: Stands for a text's end, as no word can hold it.
END = b"\n"
#: Counts up to this one are discounted.
DISCOUNTED = 5
#: Ids per block of documents.
BLOCK_IDS = 4096
#: Bytes of text for each shard of the counts, and the fewest shards.
SHARD_BYTES = 32 << 20
FEWEST_SHARDS = 16
#: Distinct words that a task counts before it hands them on.
_MOST_COUNTED = 1_000_000
_SENT = "shard long, block long, data binary"
_ARROW = pa.schema([("shard", pa.int64()), ("block", pa.int64()), ("data", pa.binary())])


def words_of(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END]


def discounts(having: np.ndarray) -> np.ndarray:
    """Good-Turing factor for each count from 0 to ``DISCOUNTED``; ``having[r]``: how many events were seen r times.

    Where the numbers are too few for the estimate, half an event is taken off each count.
    """
    out, n, k = np.ones(DISCOUNTED + 1), having.tolist(), DISCOUNTED
    common = (k + 1) * n[k + 1] / n[1] if n[1] else 1.0
    for r in range(1, k + 1):
        found = ((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common) if n[r] and common != 1 else 0.0
        out[r] = found if 0 < found < 1 else (r - 0.5) / r
    return out


def freed(factors: np.ndarray, having: np.ndarray) -> np.ndarray:
    """Events that discounts take off, and one more; the last axis of ``having`` holds how many were seen 1 to ``DISCOUNTED`` times."""
    return 1 + having @ ((1 - factors[1:]) * np.arange(1, DISCOUNTED + 1))


@dataclass
class Words:
    """Plain frequencies: all that is needed besides a word's own count."""

    tokens: int
    distinct: int
    factors: np.ndarray
    unknown: float

    def frequency(self, n: np.ndarray) -> np.ndarray:
        """Probability of words seen ``n`` times, whatever comes before; ``unknown`` for 0."""
        return np.where(n > 0, np.where(n > DISCOUNTED, 1, self.factors[np.minimum(n, DISCOUNTED)]) * n / (self.tokens + 1), self.unknown)


def _packed(*values) -> bytes:
    """Values and arrays in few bytes: those of one significance stand together, as the high ones are mostly 0."""
    flat = [(v.dtype.str, v.shape, np.ascontiguousarray(v).reshape(-1, 1).view(np.uint8).T.tobytes()) if isinstance(v, np.ndarray) else v for v in values]
    raw = pickle.dumps(flat)
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def _unpacked(data: bytes) -> list:
    flat = pickle.loads(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True))
    array = lambda kind, shape, raw: np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).reshape(-1).view(kind).reshape(shape)
    return [array(*v) if isinstance(v, tuple) else v for v in flat]


def _rows(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _ARROW.types)], schema=_ARROW) if rows else _ARROW.empty_table()


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _dealt(shard: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """The columns' values of each shard, in the order they had."""
    order = np.argsort(shard, kind="stable")
    shard = shard[order]
    starts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]])
    for s, *parts in zip(shard[starts].tolist(), *(np.split(c[order], starts[1:]) for c in columns)):
        yield s, parts


def _block():
    return F.coalesce(F.floor(F.col("doc_id") / BLOCK_IDS), F.lit(-1)).cast("long")


def _count_words(shards: int):
    """Sends the words of each block, with their counts in the texts to learn from."""

    def emit(blocks: dict) -> Iterator[pa.RecordBatch]:
        for block, (known, parts) in blocks.items():
            n = np.bincount(np.concatenate([np.zeros(0, np.int64), *parts]), minlength=len(known))
            words = _hashes(list(known))
            yield from _rows([(s, block, _packed(*part)) for s, part in _dealt(words % np.uint64(shards), words, n)]).to_batches()

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict = {}
        for batch in batches:
            for block, text, learned in zip(*(c.to_pylist() for c in batch.columns)):
                if block not in blocks:
                    if sum(len(known) for known, _ in blocks.values()) > _MOST_COUNTED // 2:
                        yield from emit(blocks)
                        blocks = {}
                    blocks[block] = defaultdict(count().__next__), []
                known, parts = blocks[block]
                ids = np.fromiter(map(known.__getitem__, words_of(text)), dtype=np.int64)
                if learned:
                    parts.append(ids)
        yield from emit(blocks)

    return over


def _add_words(sent: pa.Table) -> pa.Table:
    """Answers each block with its words' counts over all blocks; a row without a block says how many words have which count.

    The counts stand in the order of the words' hashes, which the block knows itself.
    """
    asked = [_unpacked(d) for d in sent["data"].to_pylist()]
    words, where = np.unique(np.concatenate([w for w, _ in asked]), return_inverse=True)
    n = np.zeros(len(words), np.int64)
    np.add.at(n, where, np.concatenate([c for _, c in asked]))
    of_block = defaultdict(list)
    for block, part in zip(sent["block"].to_pylist(), np.split(where, np.cumsum([len(w) for w, _ in asked])[:-1])):
        of_block[block].append(part)
    having = np.bincount(np.minimum(n, DISCOUNTED + 2), minlength=DISCOUNTED + 3)
    shard = sent["shard"][0].as_py()
    answers = [(shard, block, _packed(n[np.unique(np.concatenate(parts))])) for block, parts in of_block.items()]
    return _rows([*answers, (shard, None, _packed(having, int(n.sum())))])


def _answered(hashes: np.ndarray, answers: pa.Table, shards: int) -> np.ndarray:
    """The count of each of a block's words, from the answers of all shards."""
    words, where = np.unique(hashes, return_inverse=True)
    counts = np.empty(len(words), np.int64)
    by_shard = answers.sort_by("shard")["data"].to_pylist()
    counts[np.argsort(words % np.uint64(shards), kind="stable")] = np.concatenate([_unpacked(d)[0] for d in by_shard])
    return counts[where]


def _summaries(rows: DataFrame) -> list[list]:
    """What the shards say about all their counts: one row each."""
    return [_unpacked(bytes(r.data)) for r in rows.where("block is null").select("data").collect()]


def _pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array([_packed(t) for t in batch.column("text").to_pylist()], pa.binary()))


def _count_pairs(model: Words, shards: int, frequent: int):
    """Sends the pairs of a block with the texts they stand in, and what is known of each text without them.

    Pairs that start with a word seen ``frequent`` times or more go to several shards.
    """

    def over(texts: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(texts):
            return _ARROW.empty_table()
        block = texts["block"][0].as_py()
        known = defaultdict(count().__next__)
        end = known[END]
        # The order names the texts, so it must be the same whenever a task is run again.
        texts = texts.sort_by([("doc_id", "ascending"), ("held_out", "ascending"), ("text", "ascending")])
        ids = [np.fromiter(map(known.__getitem__, words_of(*_unpacked(t))), dtype=np.int64) for t in texts["text"].to_pylist()]
        before = np.concatenate([x for i in ids for x in ([end], i[:-1])])
        sizes, word = np.array([len(i) for i in ids]), np.concatenate(ids)
        text, learned = np.repeat(np.arange(len(ids)), sizes), np.repeat(~texts["held_out"].to_numpy(), sizes)
        hashes = _hashes(list(known))
        n = _answered(hashes, answers, shards)
        starts = np.r_[0, np.cumsum(sizes)[:-1]]
        over_text = lambda of_word, at: np.add.reduceat(of_word[at], starts)
        base = over_text(np.log10((n + 1) / (model.tokens + model.distinct + 1)), word)
        out = [(int(block % shards), block, _packed("texts", texts["doc_id"].to_pylist(), texts["held_out"].to_pylist(), sizes, over_text((n > 0).astype(np.int64), word), base, -over_text(np.log10(n + 1), before)))]

        pair = before * len(known) + word
        order = np.argsort(pair, kind="stable")
        pair, text = pair[order], text[order].astype(np.uint32)
        starts = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]])
        times, seen = np.diff(np.r_[starts, len(pair)]), np.add.reduceat(learned[order].astype(np.int64), starts)
        before, word = np.divmod(pair[starts], len(known))
        part = (hashes[word] >> np.uint64(20)) % (1 + n[before] // frequent).astype(np.uint64)
        shard = (hashes[before] + part * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(shards)
        pairs = _dealt(shard, before, word, seen.astype(np.uint32), times.astype(np.uint32))
        for (s, (before, word, seen, times)), (_, in_texts) in zip(pairs, _dealt(np.repeat(shard, times), text)):
            own, at = np.unique(np.concatenate([before, word]), return_inverse=True)
            before, word = np.split(at.astype(np.uint32), 2)
            out.append((s, block, _packed("pairs", hashes[own], n[own], np.diff(before, prepend=np.uint32(0)), word, seen, times, *in_texts)))
        return _rows(out)

    return over


def _add_pairs(model: Words, frequent: int):
    """Counts pairs over all blocks and sums up their scores for each text, as far as these don't depend on the pairs' discounts."""

    def over(sent: pa.Table) -> pa.Table:
        out, asked = [], []
        for block, data in zip(sent["block"].to_pylist(), sent["data"].to_pylist()):
            kind, *values = _unpacked(data)
            if kind == "texts":
                out.append((None, block, data))
            else:
                names, n, before, word, *rest = values
                before = np.cumsum(before)
                asked.append((block, (names[before], names[word], n[before], n[word], *rest)))
        if not asked:
            return _rows(out)
        before, word, n_before, n, learned = (np.concatenate([v[i] for _, v in asked]) for i in range(5))
        order = np.lexsort((word, before))
        before, word = before[order], word[order]
        new = np.r_[True, (before[1:] != before[:-1]) | (word[1:] != word[:-1])]
        pair = np.empty(len(order), np.int64)
        pair[order] = np.cumsum(new) - 1
        starts = np.flatnonzero(new)
        seen, low = np.add.reduceat(learned[order].astype(np.int64), starts), model.frequency(n[order[starts]])
        first = before[starts]
        new = np.r_[True, first[1:] != first[:-1]]
        history, names = np.cumsum(new) - 1, first[new]
        few = np.stack([np.bincount(history[seen == r], minlength=len(names)) for r in range(1, DISCOUNTED + 1)], axis=1)
        taken = np.bincount(history, weights=low * (seen > 0), minlength=len(names))
        spread = n_before[order[starts[new]]] >= frequent
        score = np.log10(np.where(seen > 0, seen, low))

        ends = np.cumsum([len(v[0]) for _, v in asked])
        for (block, (*_, times, text)), pairs in zip(asked, np.split(pair, ends[:-1])):
            pairs = np.repeat(pairs, times)
            texts, at = np.unique(text, return_inverse=True)
            sums = np.bincount(at, weights=score[pairs])
            kinds = np.bincount(at * (DISCOUNTED + 2) + np.minimum(seen[pairs], DISCOUNTED + 1), minlength=len(texts) * (DISCOUNTED + 2))
            unseen = np.flatnonzero(seen[pairs] == 0)
            after, which = np.unique(history[pairs[unseen]], return_inverse=True)
            out.append((None, block, _packed(
                "sums", texts, sums, kinds.reshape(-1, DISCOUNTED + 2)[:, 1:-1].astype(np.uint32), text[unseen], which.astype(np.uint32),
                np.where(spread[after], names[after], np.uint64(0)), few[after].astype(np.uint32), taken[after],
            )))
        having = np.bincount(np.minimum(seen, DISCOUNTED + 2), minlength=DISCOUNTED + 3)
        return _rows([*out, (None, None, _packed(having, names[spread], few[spread], taken[spread]))])

    return over


def score(docs: DataFrame, held_out) -> DataFrame:
    """Every text's log10 probability under a model learned from the rows where ``held_out`` is false.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known``, ``train_tokens``, ``base_score`` (add-one estimate of plain
    frequencies) and ``score``.  Words end at ASCII white space, A to Z count as
    lower case, and a null text is empty: its end alone is scored.  Repeated
    rows are learned from and scored each for itself.
    """
    shards = FEWEST_SHARDS + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES
    texts = docs.select(_block().alias("block"), "doc_id", "text", held_out.alias("held_out"))
    sent = texts.select("block", "text", ~F.col("held_out")).mapInArrow(_count_words(shards), _SENT)
    words = checkpointed(sent.groupBy("shard").applyInArrow(_add_words, _SENT))
    told = _summaries(words)
    having = sum((h for h, _ in told), np.zeros(DISCOUNTED + 3, np.int64))
    tokens, factors = sum(n for _, n in told), discounts(having)
    model = Words(tokens, int(having[1:].sum()), factors, float(freed(factors, having[1:DISCOUNTED + 1])) / (tokens + 1))

    frequent = 1 + tokens // (8 * shards)
    packed = texts.mapInArrow(_pack_texts, "block long, doc_id long, text binary, held_out boolean")
    sent = packed.groupBy("block").cogroup(words.where("block is not null").groupBy("block")).applyInArrow(_count_pairs(model, shards, frequent), _SENT)
    sums = checkpointed(sent.groupBy("shard").applyInArrow(_add_pairs(model, frequent), _SENT))
    told = _summaries(sums)
    factors = discounts(sum((t[0] for t in told), np.zeros(DISCOUNTED + 3, np.int64)))
    # Few words are frequent enough to be spread; their parts are added up here.
    frequent, where = np.unique(np.concatenate([np.zeros(0, np.uint64), *(t[1] for t in told)]), return_inverse=True)
    few, taken = np.zeros((len(frequent), DISCOUNTED), np.int64), np.zeros(len(frequent))
    if len(frequent):
        np.add.at(few, where, np.concatenate([t[2] for t in told]))
        np.add.at(taken, where, np.concatenate([t[3] for t in told]))
    backoff = lambda few, taken: np.log10(freed(factors, few)) - np.log10(1 - taken)
    of_frequent = backoff(few, taken)
    schema = pa.schema([
        ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("train_tokens", pa.int64()),
        ("base_score", pa.float64()), ("score", pa.float64()),
    ])

    def over(rows: pa.Table) -> pa.Table:
        parts = [_unpacked(d) for d in rows["data"].to_pylist()]
        doc_id, held, sizes, known, base, alone = next(p[1:] for p in parts if p[0] == "texts")
        total = alone.copy()
        for _, texts, sums, kinds, unseen, which, names, few, taken in (p for p in parts if p[0] == "sums"):
            total[texts] += sums + kinds @ np.log10(factors[1:])
            weight = backoff(few, taken)
            spread = names > 0
            weight[spread] = of_frequent[np.searchsorted(frequent, names[spread])]
            total += np.bincount(unseen, weights=weight[which], minlength=len(total))
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip((doc_id, held, sizes, known, np.full(len(sizes), tokens), base, total), schema.types)], schema=schema)

    return sums.where("block is not null").groupBy("block").applyInArrow(
        over, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document; one in seven, by a hash of the id, is held out."""
    return score(table(spark, tables_dir, "documents"), F.coalesce(id_remainder(F.col("doc_id"), 7) == 2, F.lit(False)))
