"""Sampled segmentations of text into the pieces of a SentencePiece model, and back.

All ways to cut a text into pieces form a lattice. A model that only ranks its pieces gives each the
probability that Zipf's law gives its rank, which makes every way of cutting a text more or less likely.
Training on several segmentations of a text instead of the single best one makes a language model robust.

The segmentations of one text are drawn without replacement by the Gumbel top-k trick. A text is a sequence of
decisions, each choosing the last piece of what is left of a word. The first segmentation is drawn freely and
has the highest perturbed value. All segmentations that leave a known one within a stretch of decisions share one
bound on their perturbed value, which the best of them reaches. An A-star search takes the highest of these bounds,
draws where that one leaves, decides anew there and goes on freely. What is left of the stretch gets lower bounds.
No segmentation can come twice.

Pieces never cross from one word into the next, so each distinct word has a lattice of its own, summed up once
for all its occurrences in a batch. Random numbers depend on the row's key and the place in the text only.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import count
from math import exp, expm1, inf, log, log1p
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lotstream.llm.tables import read_table
from lotstream.llm.words import Texts, mix, release_memory, texts_of

MODEL = "piece_bpe_32k.model"

#: Segmentations drawn for each text.
SAMPLES = 2

#: Logarithm of the weight of a byte that stands for itself.
BYTE_WEIGHT = -14.0

#: Words of a batch are handled together up to the place that this many of them reach, and one by one beyond it.
TOGETHER = 8

#: Bytes of text whose words share their lattices.
BATCH = 1 << 20

_SPACE = 32
_CODES = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Pieces:
    """The pieces of a model as bytes, with a space for its sign for spaces, and their weights."""

    texts: list[bytes]
    weights: np.ndarray
    byte_ids: np.ndarray

    @classmethod
    def load(cls, model_file: str) -> Pieces:
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        skipped = [model.is_control(i) or model.is_unknown(i) for i in ids]
        byte_ids = np.array([i for i in ids if model.is_byte(i)])
        texts = [b"" if skipped[i] else model.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        for value, i in enumerate(byte_ids):
            texts[i] = bytes([value])
        ranks = np.argsort(np.argsort([-model.get_score(i) for i in ids], kind="stable"))
        weights = -np.log(ranks + 2.0)
        weights[byte_ids] = BYTE_WEIGHT
        return cls(texts, weights, byte_ids)

    def __post_init__(self) -> None:
        self.sizes = np.array([len(text) for text in self.texts], np.int16)
        plain = np.setdiff1d(np.flatnonzero(self.sizes), self.byte_ids)
        self.lengths = np.unique(np.append(self.sizes[plain], 1)).tolist()
        self.factors = np.multiply.accumulate(np.full(self.lengths[-1], _FACTOR))
        backwards = [np.frombuffer(self.texts[i][::-1], np.uint8) for i in plain]
        keys = np.array([(_CODES[text] * self.factors[: len(text)]).sum() for text in backwards], np.uint64)
        keys *= _FACTOR
        order = np.argsort(keys)
        self.keys, self.ids = np.append(keys[order], np.uint64(2**64 - 1)), np.append(plain[order], -1).astype(np.int32)
        slots, first, sizes = np.unique(self.keys >> np.uint64(44), return_index=True, return_counts=True)
        self.used, self.first, self.most = np.zeros(2**20, bool), np.zeros(2**20, np.int32), int(sizes.max())
        self.used[slots], self.first[slots] = True, first
        known = {self.texts[i] for i in plain}
        endings = max(1 + sum(text[i:] in known for i in range(len(text) - 1)) for text in known | {b" "})
        self.width = 8 << max(0, (endings - 1) // 8).bit_length()  # bits of a whole number

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``keys`` belong to pieces, and the ids of these pieces."""
        keys = keys * _FACTOR
        slots = (keys >> np.uint64(44)).view(np.int64)
        rows = np.flatnonzero(self.used[slots])
        keys, at = keys[rows], self.first[slots[rows]]
        for _ in range(self.most - 1):
            at += self.keys[at] < keys
        hit = self.keys[at] == keys
        return rows[hit], self.ids[at[hit]]


@dataclass
class Lattices:
    """The lattices of distinct words.

    Words are ranked by falling length, and their n-th bytes lie side by side from ``first[n]`` on. The pieces that end at
    a byte are its choices, by rising length. They lie in ``pieces`` from ``choices[byte]`` on, with their ``lengths``, the
    ``logs`` of their probabilities and their ``byte``. Each row of ``sums`` has the summed probabilities of a byte's choices.
    """

    first: np.ndarray
    choices: np.ndarray
    byte: np.ndarray
    pieces: np.ndarray
    lengths: np.ndarray
    logs: np.ndarray
    sums: np.ndarray

    @classmethod
    def build(cls, vocabulary: Pieces, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Lattices:
        """Lattices of the words that begin at ``starts`` in ``data``; ``sizes`` fall."""
        longest = int(sizes.max())
        counts = np.searchsorted(-sizes, -np.arange(longest + 1), "right")
        first = np.cumsum(np.append(0, counts[1:])) - np.append(0, counts[1:])
        place = np.repeat(np.arange(1, longest + 1, dtype=np.int32), counts[1:])
        rank = (np.arange(len(place)) - first[place]).astype(np.int32)
        at = starts[rank] + place - 1
        single = vocabulary.byte_ids[data[at]]
        used, keys, hits = np.ones(len(place), np.int16), np.zeros(len(place), np.uint64), []
        for length in range(1, min(longest, vocabulary.lengths[-1]) + 1):
            begin = first[length]  # earlier bytes have less of their word before them
            keys[begin:] += _CODES[data[at[begin:] - length + 1]] * vocabulary.factors[length - 1]
            if length in vocabulary.lengths:
                found, ids = vocabulary.find(keys[begin:])
                found = (found + begin).astype(np.int32)
                if length == 1:
                    single[found] = ids
                else:
                    hits.append((found, used[found], ids))
                    used[found] += 1
        choices = np.append(0, np.cumsum(used))
        pieces = np.empty(choices[-1], np.int32)
        pieces[choices[:-1]] = single
        for found, number, ids in hits:
            pieces[choices[found] + number] = ids
        del hits, keys, at
        byte = np.repeat(np.arange(len(place), dtype=np.int32), used)
        lengths, weights = vocabulary.sizes[pieces], vocabulary.weights[pieces]
        back = place[byte] - lengths
        before = first.astype(np.int32)[back] + rank[byte]
        before[back == 0] = -1
        del back
        totals = cls._totals(first, counts, sizes, choices, weights, lengths, before)
        logs = weights
        logs += totals[before]
        logs -= totals[byte]
        logs = np.minimum(logs, 0, out=logs).astype(np.float32)
        del before, weights
        summed = np.append(0, np.cumsum(np.exp(logs), dtype=np.float64))
        sums = np.ones((len(place), vocabulary.width), np.float32)
        sums[byte, np.arange(len(byte)) - choices[byte]] = summed[1:] - summed[choices[byte]]
        sums[np.arange(len(place)), used - 1] = 1
        return cls(first, choices, byte, pieces, lengths, logs, sums)

    @staticmethod
    def _totals(first, counts, sizes, choices, weights, lengths, before) -> np.ndarray:
        """The logarithm of the summed weight of all ways to cut each word up to each byte, then 0 for the start of words."""
        totals = np.zeros(len(choices))
        together = max(int(np.searchsorted(-counts, -TOGETHER, "right")) - 1, 0)
        for place in range(1, together + 1):
            rows = slice(first[place], first[place] + counts[place])
            begins = choices[rows]
            some = slice(begins[0], choices[rows.stop])
            ways = weights[some] + totals[before[some]]
            begins = begins - begins[0]
            most = np.maximum.reduceat(ways, begins)
            ways -= np.repeat(most, np.diff(begins, append=len(ways)))
            totals[rows] = most + np.log(np.add.reduceat(np.exp(ways), begins))
        weights, lengths = memoryview(weights), memoryview(lengths)
        for rank in range(counts[together + 1] if together + 1 < len(counts) else 0):
            at = first[1 : sizes[rank] + 1] + rank
            so_far = [0.0, *totals[at[:together]].tolist()]
            for begin, end in zip(choices[at[together:]].tolist(), choices[at[together:] + 1].tolist()):
                ways = [weight + so_far[-length] for weight, length in zip(weights[begin:end], lengths[begin:end])]
                most = max(ways)
                so_far.append(most + log(sum([exp(way - most) for way in ways])))
            totals[at] = so_far[1:]
        return totals


@dataclass
class Draw:
    """Decisions for all words of a batch, backwards within each word, as places among the choices of the lattices.

    ``pieces`` has their pieces in the order of the text. Those of a word begin at ``first``, and ``costs`` sums the
    negative log probabilities of all decisions before.
    """

    first: np.ndarray
    choices: np.ndarray
    word: np.ndarray
    pieces: np.ndarray
    costs: np.ndarray


def draw(lattices: Lattices, ranks: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> Draw:
    """Segments each word, given by its rank in ``lattices``, from its end by the pieces' probabilities."""
    steps, active, left = [], np.arange(len(ranks)), sizes
    number = f"u{lattices.sums.shape[1] // 8}"
    while len(active) >= TOGETHER:
        at = lattices.first[left] + ranks
        keys = keys * _FACTOR
        level = ((keys >> np.uint64(41)).astype(np.float32) + np.float32(0.5)) / np.float32(2**23)
        below = np.packbits(lattices.sums[at] < level[:, None], axis=1).view(number)[:, 0]
        chosen = lattices.choices[at] + np.bitwise_count(below)
        steps.append((active, chosen))
        left = left - lattices.lengths[chosen]
        more = np.flatnonzero(left)
        active, ranks, left, keys = active[more], ranks[more], left[more], keys[more]
    rests = {
        word: _draw_alone(lattices, rank, place, key)
        for word, rank, place, key in zip(active.tolist(), ranks.tolist(), left.tolist(), keys.tolist()) if place
    }
    counts = np.zeros(len(sizes), np.int64)
    for active, _ in steps:
        counts[active] += 1
    for word, rest in rests.items():
        counts[word] += len(rest)
    first = np.append(0, np.cumsum(counts))
    choices = np.empty(first[-1], np.int64)
    for turn, (active, chosen) in enumerate(steps):
        choices[first[active] + turn] = chosen
    for word, rest in rests.items():
        choices[first[word + 1] - len(rest) : first[word + 1]] = rest
    costs = np.append(0, np.cumsum(-lattices.logs[choices].astype(np.float64)))
    forwards = np.repeat(first[:-1] + first[1:] - 1, counts) - np.arange(first[-1])
    pieces = lattices.pieces[choices[forwards]]
    return Draw(first, choices, np.repeat(np.arange(len(sizes)), counts), pieces, costs)


def _draw_alone(lattices: Lattices, rank: int, left: int, key: int) -> list[int]:
    """What ``draw`` decides for the rest of one word, without the cost of handling arrays of a few words."""
    chosen, factor = [], int(_FACTOR)
    while left:
        at = int(lattices.first[left]) + rank
        key = key * factor % 2**64
        level = np.float32(((key >> 41) + 0.5) / 2**23)
        chosen.append(int(lattices.choices[at]) + int(lattices.sums[at].searchsorted(level)))
        left -= int(lattices.lengths[chosen[-1]])
    return chosen


@dataclass
class Segmentation:
    """One segmentation of a text: its decisions and their words, pieces, and summed costs before each decision."""

    choices: np.ndarray
    word: np.ndarray
    pieces: np.ndarray
    costs: np.ndarray

    @property
    def weight(self) -> float:
        return float(self.costs[0] - self.costs[-1])


def distinct_segmentations(lattices: Lattices, draws: list[Draw], words: range, key: int) -> tuple[list[Segmentation], float]:
    """The segmentations of one text with the highest perturbed values, in this order, and the next lower value."""
    random, number = Random(key), count()
    bounds: list[tuple] = []

    def add(weight: float, most: float, *what) -> None:
        """Adds a set of segmentations by its best perturbed value, distributed as below ``most``."""
        value = weight - log(-log(random.random() or 0.5))
        low, high = min(value, most), max(value, most)
        heappush(bounds, (log1p(exp(low - high)) - low, next(number), *what))

    def add_leaving(known: Segmentation, start: int, stop: int, most: float) -> None:
        """Adds all that agree with ``known`` up to one of these decisions and choose otherwise there."""
        cost = float(known.costs[stop] - known.costs[start])
        if cost > 0:
            add(float(known.costs[0] - known.costs[start]) + log(-expm1(-cost)), most, known, start, stop, [])

    def free(since: int) -> Segmentation:
        one = draws[len(found)]
        start, stop = one.first[since], one.first[words.stop]
        return Segmentation(one.choices[start:stop], one.word[start:stop], one.pieces[start:stop], one.costs[start : stop + 1])

    found: list[Segmentation] = []
    found.append(free(words.start))
    add_leaving(found[0], 0, len(found[0].choices), -log(-log(random.random() or 0.5)))
    while bounds and len(found) < len(draws):
        value, _, known, start, stop, excluded = heappop(bounds)
        turn = start
        if not excluded:  # the decision at which the best one leaves
            cost = -log1p(random.random() * expm1(float(known.costs[start] - known.costs[stop])))
            turn += int(known.costs[start + 1 : stop].searchsorted(known.costs[start] + cost))
            add_leaving(known, start, turn, -value)
            add_leaving(known, turn + 1, stop, -value)
            excluded = [int(known.choices[turn])]
        at, word = int(lattices.byte[known.choices[turn]]), int(known.word[turn])
        begin, end = lattices.choices[at : at + 2].tolist()
        shares = enumerate(np.exp(lattices.logs[begin:end].astype(np.float64)).tolist(), begin)
        others = {piece: share for piece, share in shares if share > 0 and piece not in excluded}
        if not others:  # they are less likely than a rounding error
            continue
        chosen = random.choices(list(others), list(others.values()))[0]
        del others[chosen]
        if others:
            before = float(known.costs[0] - known.costs[turn])
            add(before + log(sum(others.values())), -value, known, turn, turn + 1, [*excluded, chosen])

        place = int(lattices.first.searchsorted(at, "right")) - 1
        rank, left, anew = at - int(lattices.first[place]), place - int(lattices.lengths[chosen]), [chosen]
        while left:
            at = int(lattices.first[left]) + rank
            anew.append(int(lattices.choices[at]) + int(lattices.sums[at].searchsorted(np.float32(random.random()))))
            left -= int(lattices.lengths[anew[-1]])
        begin, later = int(known.word.searchsorted(word)), free(word + 1)
        whole = np.append(known.choices[begin:turn], anew)
        costs = known.costs[turn] - np.cumsum(lattices.logs[anew], dtype=np.float64)
        found.append(
            Segmentation(
                np.concatenate([known.choices[:turn], anew, later.choices]),
                np.concatenate([known.word[:turn], [word] * len(anew), later.word]),
                np.concatenate([known.pieces[:begin], lattices.pieces[whole[::-1]], later.pieces]),
                np.concatenate([known.costs[: turn + 1], costs, later.costs[1:] + (costs[-1] - later.costs[0])]),
            )
        )
        add_leaving(found[-1], turn + 1, len(found[-1].choices), -value)
    return found, -bounds[0][0] if bounds else -inf


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts with a space before each, where its words begin (spaces belong to the next word), and each text's first word."""
    size = np.diff(texts.offsets)
    some = size > 0
    data = np.insert(texts.data, texts.offsets[:-1][some], _SPACE)
    offsets = texts.offsets + np.append(0, np.cumsum(some))
    space = data == _SPACE
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[offsets[:-1][some]] = True
    starts = np.flatnonzero(begins)
    return data, starts, np.searchsorted(starts, offsets)


def encode_texts(vocabulary: Pieces, texts: Texts, keys: np.ndarray, samples: int) -> Iterator[tuple]:
    """Row, sample, piece ids, log probability and log inclusion probability of every segmentation drawn."""
    data, starts, first = _words(texts)
    if not len(starts):
        return
    sizes = np.diff(starts, append=len(data))
    place = np.arange(len(data)) - np.repeat(starts, sizes) + 1
    factors = np.multiply.accumulate(np.full(int(sizes.max()), _FACTOR))
    hashes = mix(np.add.reduceat(_CODES[data] * factors[place - 1], starts))
    _, example, word = np.unique(hashes, return_index=True, return_inverse=True)
    order = np.argsort(-sizes[example], kind="stable")
    lattices = Lattices.build(vocabulary, data, starts[example[order]], sizes[example[order]])
    ranks = np.argsort(order)[word]
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    within = np.arange(len(starts)) - first[row]
    word_keys = mix(keys[row] + mix(within.astype(np.uint64)))
    draws = [draw(lattices, ranks, sizes, mix(word_keys + np.uint64(number))) for number in range(samples)]
    for text in np.flatnonzero(np.diff(first)).tolist():
        found, next_value = distinct_segmentations(lattices, draws, range(first[text], first[text + 1]), int(keys[text]))
        for sample, one in enumerate(found):
            ahead = one.weight - next_value
            inclusion = log(-expm1(-exp(min(ahead, 700)))) if ahead > -30 else ahead
            yield text, sample, one.pieces, one.weight, min(inclusion, 0.0)


def decode_pieces(vocabulary: Pieces, ids: np.ndarray) -> str:
    """The text that pieces stand for."""
    return b"".join([vocabulary.texts[i] for i in ids])[1:].decode()


_SCHEMA = "sample int, pieces array<int>, log_probability double, log_inclusion double"


def sample_segmentations(docs: DataFrame, model_file: str, samples: int = SAMPLES, key: str = "doc_id") -> DataFrame:
    """Up to ``samples`` distinct segmentations of each text.

    ``docs`` needs ``key``, a number, and ``text``; other columns are ignored. Returns ``key``, ``sample`` (from 0),
    ``pieces`` (ids of the model's pieces; decoding them gives the text exactly), ``log_probability`` of the
    segmentation among all of the text, and ``log_inclusion``, the logarithm of its probability to be among those
    drawn, for weighting samples without bias.

    The same key and text always give the same segmentations. Null and empty texts have one segmentation, without
    pieces, and so do few other texts have less than ``samples``. A null key counts as 0.
    """
    vocabulary = Pieces.load(model_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column(1), BATCH):
                ids = batch.column(0).slice(texts.first_row, len(texts))
                keys = mix(ids.fill_null(0).to_numpy().view(np.uint64) + np.uint64(1))
                empty = np.flatnonzero(np.diff(texts.offsets) == 0)
                rows = [(row, 0, np.empty(0, np.int32), 0.0, 0.0) for row in empty]
                rows += encode_texts(vocabulary, texts, keys, samples)
                row, sample, pieces, weight, inclusion = zip(*rows)
                offsets = pa.array(np.append(0, np.cumsum([len(p) for p in pieces])).astype(np.int32))
                lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(pieces).astype(np.int32)))
                columns = [ids.take(pa.array(row)), pa.array(sample, pa.int32()), lists, pa.array(weight), pa.array(inclusion)]
                yield pa.RecordBatch.from_arrays(columns, [key, *(c.split()[0] for c in _SCHEMA.split(", "))])
        release_memory()

    return docs.select(F.col(key).cast("long"), "text").mapInArrow(encode, f"{key} long, {_SCHEMA}")


def decode_segmentations(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with ``text`` in place of ``pieces``."""
    vocabulary = Pieces.load(model_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if ids is None else decode_pieces(vocabulary, ids) for ids in batch.column("pieces").to_pylist()]
            place = batch.schema.get_field_index("pieces")
            yield batch.set_column(place, "text", pa.array(texts, pa.string()))

    schema = ", ".join(f"`{n}` {t}" if n != "pieces" else "text string" for n, t in encoded.dtypes)
    return encoded.mapInArrow(decode, schema)


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled segmentations of every text in ``documents``, with the model in the folder ``TOKENIZER_DIR`` names."""
    return sample_segmentations(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
