"""A word bigram model with Katz back-off, and the probability it gives to texts.

Seen word pairs keep their relative frequency, lowered for rare pairs by the
Good-Turing estimate of how often such pairs return.  The probability this
frees goes to the words not seen after the same word, in proportion to their
own frequency; a weight for each history makes the sum over the vocabulary,
with one place for unknown words, exactly one.

Most word pairs of a corpus are rare, so a table with a row for each of them is
larger than the texts.  Here texts are coded in blocks.  A block sends each of
its words and pairs once, as sorted lists of hashes cut by range; each range is
added up over all blocks, and the totals go back in the order of the hashes,
without them.  Neither the counts nor the texts ever have to fit into one task.
Words and pairs are told apart by 63 bits of their hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.llm.words import hash_words, mix, text_slices, word_hashes
from bizlens.session import stored

END = hash_words([" end"])  # no word holds a space
RELIABLE = 5  # pairs seen more often keep their frequency
ROOM = 0.5  # added to each word's count, so that unknown words have a probability
BLOCK = 1 << 21  # tokens coded together; larger blocks repeat fewer pairs and take more memory
RANGE = 1 << 21  # at most about as many hashes are added up together
FIRST, ELSEWHERE = 1, 2  # marks of a block's keys


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers in little space: the lowest bytes of all, then the next ones and so on, compressed."""
    planes = np.ascontiguousarray(numbers.reshape(-1).view(np.uint8).reshape(-1, 8).T)
    return np.int64(planes.size).tobytes() + pa.compress(planes, "zstd", asbytes=True)


def unpacked(data: pa.Scalar, kind: type[np.integer] = np.int64) -> np.ndarray:
    """The numbers that were ``packed``, as ``kind``, which must have room for them."""
    data = data.as_buffer()
    size = int(np.frombuffer(data[:8], np.int64)[0])
    planes = np.frombuffer(pa.decompress(data[8:], size, "zstd"), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes[:np.dtype(kind).itemsize].T).view(kind).reshape(-1)


def learnt_from(held_out: pa.Array) -> np.ndarray:
    """Which rows the model learns from; one that may be held out is not among them."""
    return ~held_out.fill_null(True).to_numpy(zero_copy_only=False)


def text_blocks(docs: DataFrame) -> DataFrame:
    """(block, n_tokens, learnt, ids, held_out, words, tokens): the rows of ``docs`` (id, held_out, text), many to a block.

    ``learnt`` counts the tokens of rows that are not held out.  ``words`` has the hashes of the block's
    distinct words, the end token first, and ``tokens`` their places there, text after text.  Letters
    A to Z count as lower case.  Every text ends with an end token, so a null or empty text has one
    token.  One more end token stands before the first text.
    """

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, rows, parts, size, learnt = TaskContext.get().partitionId() << 33, [], [END], 0, 0

        def whole() -> pa.RecordBatch:
            tokens, words = pd.factorize(np.concatenate(parts))
            table = pa.Table.from_batches(rows).combine_chunks()
            lists = [pa.ListArray.from_arrays([0, table.num_rows], table[name].combine_chunks()) for name in ("id", "held_out")]
            return pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([size]), pa.array([learnt]), *lists, pa.array([packed(words)]), pa.array([packed(tokens)])],
                ["block", "n_tokens", "learnt", "ids", "held_out", "words", "tokens"])

        for batch in text_slices(batches):
            hashes, starts = word_hashes(pc.ascii_lower(pc.fill_null(batch.column("text"), "")))
            parts.append(np.insert(hashes, starts[1:], END))
            rows.append(batch.select(["id", "held_out"]))
            size += len(parts[-1])
            learnt += int((np.diff(starts) + 1)[learnt_from(batch.column("held_out"))].sum())
            if size >= BLOCK:
                yield whole()
                block, rows, parts, size, learnt = block + 1, [], [END], 0, 0
        if rows:
            yield whole()

    return docs.mapInArrow(coded, f"block long, n_tokens long, learnt long, ids array<{dict(docs.dtypes)['id']}>, held_out array<boolean>, words binary, tokens binary")


class Block:
    """The tokens of a block and its distinct word pairs; ``pair`` says which one each token ends.

    Places within a block fit into 32 bits, which halves what a task holds all the time.
    """

    def __init__(self, row: dict[str, pa.Scalar]):
        self.words = unpacked(row["words"]).view(np.uint64)
        tokens = unpacked(row["tokens"], np.int32)
        self.token = tokens[1:]
        pair, distinct = pd.factorize(np.multiply(tokens[:-1], len(self.words), dtype=np.int64) + self.token)
        self.pair = pair.astype(np.int32)
        self.history, self.word = (distinct // len(self.words)).astype(np.int32), (distinct % len(self.words)).astype(np.int32)
        self.ends = np.flatnonzero(self.token == 0)

    def seen(self, held_out: pa.Array) -> np.ndarray:
        """How often all words and all pairs occur in the texts that are not ``held_out``."""
        learnt = np.repeat(learnt_from(held_out), np.diff(self.ends, prepend=-1))
        return np.r_[np.bincount(self.token[learnt], minlength=len(self.words)), np.bincount(self.pair[learnt], minlength=len(self.word))]

    def keys(self) -> np.ndarray:
        """Hashes of all words, which are odd, and of all pairs, which are even."""
        pairs = mix(self.words[self.history] * np.uint64(3) + mix(self.words)[self.word])
        return np.r_[mix(self.words) | np.uint64(1), pairs & ~np.uint64(1)]

    def learn(self, totals: np.ndarray) -> None:
        """Take in what ``add_up`` says of all words and pairs."""
        # Copies, so that the marks don't stay in memory with them.
        self.all_words, self.all_pairs = (part.copy() for part in np.split(totals[0], [len(self.words)]))
        own = np.flatnonzero(totals[1, len(self.words):] & FIRST)
        history, seen = self.history[own], self.all_pairs[own]

        def by_history(of: np.ndarray | slice, weights: np.ndarray | None = None) -> np.ndarray:
            return np.bincount(history[of], weights, len(self.words)).astype(np.int64)

        # For each history its followers, their own counts, and how many pairs were seen once, twice and so on.
        self.followers = np.stack([by_history(slice(None)), by_history(slice(None), self.all_words[self.word[own]]),
                                   *(by_history(seen == count) for count in range(1, RELIABLE + 1))])
        # Only blocks that have a word, be it in a held-out text, know of its followers or ask for them.
        self.shared = np.flatnonzero((self.all_words > 0) & (totals[1, :len(self.words)] & ELSEWHERE > 0))


def requests(block: int, keys: np.ndarray, values: np.ndarray, ranges: int) -> pa.RecordBatch:
    """A row for each range of hashes, with the block's ``keys`` in it and their ``values`` (a row for each kind)."""
    order = np.argsort(keys)
    keys = keys[order]
    cuts = np.searchsorted((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32), np.arange(ranges + 1, dtype=np.uint64))
    full = np.flatnonzero(np.diff(cuts))
    sent = [packed(np.vstack([np.diff(keys[a:b], prepend=np.uint64(0)).view(np.int64), values[:, order[a:b]]])) for a, b in zip(cuts[full], cuts[full + 1], strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(full), block)), pa.array(full), pa.array(sent, pa.binary())], ["block", "range", "sent"])


def add_up(kinds: int) -> Callable[[pa.Table], pa.Table]:
    """Add up ``kinds`` values for each key of a range, over all blocks.

    Each block gets the totals of its keys and a mark for each: ``FIRST`` in the one block that
    counts it among the distinct keys seen, and ``ELSEWHERE`` if other blocks have the key too.
    """

    def added(table: pa.Table) -> pa.Table:
        lists = [unpacked(sent).reshape(kinds + 1, -1) for sent in table["sent"]]
        ends = np.cumsum([0, *(one.shape[1] for one in lists)])
        which, distinct = pd.factorize(np.concatenate([np.cumsum(one[0].view(np.uint64)) for one in lists]))
        values = np.concatenate([one[1:] for one in lists], axis=1)
        del lists
        marks = np.where(np.bincount(which)[which] > 1, ELSEWHERE, 0).astype(np.int8)
        seen = np.flatnonzero(values[0])
        marks[seen[~pd.Series(which[seen]).duplicated().to_numpy()]] |= FIRST
        del seen
        totals = [np.bincount(which, kind, len(distinct)).astype(np.int64) for kind in values]
        # Distinct words at place 0, then pairs seen once, twice and so on.
        found = np.where(distinct & np.uint64(1), 0, np.minimum(totals[0], RELIABLE + 2))
        answers, counts = [], []
        for start, end in zip(ends[:-1], ends[1:], strict=True):
            own, mark = which[start:end], marks[start:end]
            answers.append(packed(np.stack([*(kind[own] for kind in totals), mark])))
            counts.append(np.bincount(found[own[mark & FIRST > 0]], minlength=RELIABLE + 3))
        return pa.table({"block": table["block"], "range": table["range"], "totals": pa.array(answers, pa.binary()), "found": pa.array(counts, pa.list_(pa.int64()))})

    return added


def answers(sent: DataFrame, kinds: int) -> DataFrame:
    """What ``add_up`` makes of all ``requests``: a row for each of them."""
    return sent.groupBy("range").applyInArrow(add_up(kinds), "block long, range long, totals binary, found array<long>")


def by_block(answered: DataFrame, name: str) -> DataFrame:
    """A row for each block, with its answers in the order of their ranges."""
    return answered.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("range", "totals"))).alias(name))


def in_order(keys: np.ndarray, answered: pa.Scalar, kinds: int) -> np.ndarray:
    """What ``add_up`` found for ``keys``: a row for each kind, then the marks."""
    out = np.zeros((kinds + 1, len(keys)), np.int64)
    order, start = np.argsort(keys), 0
    for one in answered if answered.is_valid else ():
        totals = unpacked(one["totals"]).reshape(kinds + 1, -1)
        out[:, order[start:start + totals.shape[1]]] = totals
        start += totals.shape[1]
    return out


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    for batch in batches:
        for at in range(batch.num_rows):
            yield {name: batch.column(name)[at] for name in batch.schema.names}


def kept_shares(pairs_seen: dict[int, int]) -> dict[int, float]:
    """For each small count, the share of it that Good-Turing discounting keeps.

    ``pairs_seen`` says how many pairs occur once, twice and so on.  Where a small or odd
    corpus gives no usable estimate, half an occurrence is taken off.
    """
    once = pairs_seen.get(1, 0)
    beyond = (RELIABLE + 1) * pairs_seen.get(RELIABLE + 1, 0) / once if once else 0.0
    shares = {}
    for count in range(1, RELIABLE + 1):
        here, above = pairs_seen.get(count, 0), pairs_seen.get(count + 1, 0)
        share = ((count + 1) * above / (count * here) - beyond) / (1 - beyond) if here and beyond < 1 else 0.0
        shares[count] = share if 0 < share < 1 else (count - 0.5) / count
    return shares


@dataclass
class KatzModel:
    """What the probabilities need besides the counts of a text's own words and pairs."""

    tokens: int
    vocabulary: int
    shares: dict[int, float]

    def log_probabilities(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """log10 probability of each word alone, the lower order, and of each pair's word after its history."""
        places = self.tokens + ROOM * (self.vocabulary + 1)
        alone = np.log10((block.all_words + ROOM) / places)
        followers, their_counts, *rare = block.followers
        # Every token but the last is a history, and each text's end stands for the next one's start.
        seen = np.maximum(block.all_words, 1)
        kept = seen - sum(count * (1 - share) * pairs for (count, share), pairs in zip(self.shares.items(), rare, strict=True))
        # A history whose pairs are all frequent frees nothing by itself; half an occurrence is set free for it.
        kept_total = np.minimum(kept, seen - 0.5)
        back_off = np.where(block.all_words > 0, (1 - kept_total / seen) * places / (places - their_counts - ROOM * followers), 1.0)
        after = np.log10(back_off)[block.history] + alone[block.word]
        known = np.flatnonzero(block.all_pairs)
        times = block.all_pairs[known]
        share = np.array([1.0, *self.shares.values(), 1.0])[np.minimum(times, RELIABLE + 1)]
        after[known] = np.log10(times * share * (kept_total / kept / seen)[block.history[known]])
        return alone, after


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from the rows that are not ``held_out`` and score all rows.

    Returns (``id_col``, held_out, n_tokens, n_known, train_tokens, base_score, score).
    Both scores are log10 probabilities of the whole text, the first by single words.
    Repeated rows each count and get a score; an empty table gives an empty result.
    """
    blocks = stored(text_blocks(docs.select(F.col(id_col).alias("id"), held_out.alias("held_out"), F.col(text_col).alias("text"))), "text_blocks")
    size = blocks.agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("n_tokens", "learnt"))).first()
    ranges = 1 + size["n_tokens"] // RANGE
    request = "block long, range long, sent binary"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            block = Block(row)
            yield requests(row["block"].as_py(), block.keys(), block.seen(row["held_out"].values)[None], ranges)

    counts = stored(answers(blocks.mapInArrow(count, request), 1), "pair_counts")
    found = counts.agg(*(F.coalesce(F.sum(F.col("found")[times]), F.lit(0)) for times in range(RELIABLE + 2))).first()
    counted = blocks.join(by_block(counts, "counts"), "block")

    def informed(table: pa.Table) -> tuple[dict[str, pa.Scalar], Block]:
        """The one row of ``table``, and its block, which knows how often all its words and pairs were seen anywhere."""
        (row,) = rows_of(table.to_batches())
        block = Block(row)
        block.learn(in_order(block.keys(), row["counts"], 1))
        return row, block

    def ask_followers(table: pa.Table) -> pa.Table:
        row, block = informed(table)
        return pa.Table.from_batches([requests(row["block"].as_py(), mix(block.words[block.shared]), block.followers[:, block.shared], ranges)])

    # Grouped by block, so that a task gets one at a time and not all of its blocks in one batch.
    followers = by_block(answers(counted.groupBy("block").applyInArrow(ask_followers, request), RELIABLE + 2), "followers")
    model = KatzModel(size["learnt"], found[0], kept_shares(dict(enumerate(found[1:], 1))))

    def score(table: pa.Table) -> pa.Table:
        row, block = informed(table)
        block.followers[:, block.shared] = in_order(mix(block.words[block.shared]), row["followers"], RELIABLE + 2)[:-1]
        alone, after = model.log_probabilities(block)
        starts = np.r_[0, block.ends[:-1] + 1]
        return pa.table(
            [row["ids"].values, row["held_out"].values, pa.array(np.diff(block.ends, prepend=-1)),
             pa.array(np.add.reduceat((block.all_words > 0).astype(np.int64)[block.token], starts)), pa.array(np.full(len(starts), model.tokens)),
             pa.array(np.add.reduceat(alone[block.token], starts)), pa.array(np.add.reduceat(after[block.pair], starts))],
            [id_col, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = dict(docs.dtypes)[id_col]
    return counted.join(followers, "block", "left").groupBy("block").applyInArrow(
        score, f"`{id_col}` {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
