"""Log-probabilities of texts under an n-gram model learned from the corpus.

The model is a weighted automaton. Its states are the stretches of words seen in the texts it learns from, of up
to one word less than an n-gram. An arc leads from a state by a word that was seen after it, and carries the word's smoothed
probability. For any other word, a failure arc leads to the state without its first word and carries what the smoothing left for unseen
words. A text is read once from left to right: the automaton carries its state from word to word and adds up logarithms.

The whole automaton grows with the corpus, so no task holds it. The corpus is dealt into parts of bounded size.
Each part counts its own n-grams; the counts are added up by ranges of hashes and sent back to the parts that
need them. A part then builds just the states and arcs that its own texts can reach.

Probabilities are smoothed towards those of the shorter n-gram, as if each state had been followed by ``PRIOR`` words drawn from
the shorter one's, and for single words as if each word, and one unknown word, had been seen once more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotstream.llm.blocks import BLOCK, add_up, blocks, distinct, flat, lists, parts_of, ranges
from lotstream.llm.tables import read_table
from lotstream.llm.words import mix, release_memory, texts_of, word_bounds, word_hashes

#: Words of the longest n-grams.
ORDER = 2

#: Words that smoothing adds to those seen after each state.
PRIOR = 200.0

#: The token that ends each text.
END = np.uint64(0x5DEECE66D1234567)

#: Texts are read in stretches of so many tokens side by side.
STRETCH = 256

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def tokens_of(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each token of the texts, and the number of each text's first token (and of all tokens)."""
    hashes, sizes = [np.empty(0, np.uint64)], [np.zeros(1, np.int64)]
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        for texts in texts_of(chunk):
            starts, ends, first = word_bounds(texts)
            hashes.append(np.insert(word_hashes(texts, starts, ends), first[1:], END))
            sizes.append(np.diff(first) + 1)
    return np.concatenate(hashes), np.cumsum(np.concatenate(sizes))


@dataclass
class NGrams:
    """The distinct n-grams of one length: their sorted keys, a token at which each ends, and the n-gram ending at each token."""

    keys: np.ndarray
    ends: np.ndarray
    at: np.ndarray


def ngrams_of(tokens: np.ndarray, first: np.ndarray, order: int) -> Iterator[NGrams]:
    """The n-grams of each length up to ``order`` within the texts; ``at`` is -1 where a text has too few tokens before."""
    before = np.arange(len(tokens), dtype=np.int32) - np.repeat(first[:-1].astype(np.int32), np.diff(first))
    names = tokens
    for size in range(1, order + 1):
        if size > 1:
            names = np.append(tokens[:1], mix(names[:-1] * _FACTOR + tokens[1:]))[: len(tokens)]
        ends = np.flatnonzero(before >= size - 1)
        keys, one, number = distinct(names[ends])
        at = np.full(len(tokens), -1, np.int32)
        at[ends] = number
        del number
        release_memory()
        yield NGrams(keys, ends[one], at)


@dataclass
class Automaton:
    """States are numbered from 0, the one that knows no words. Arcs are sorted by ``state * words + word``."""

    words: int
    arcs: np.ndarray
    log_probability: np.ndarray
    target: np.ndarray
    fails_to: np.ndarray
    log_failure: np.ndarray

    def step(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next state and the log10 probability of the word, for many texts at once."""
        state, total = state.copy(), np.zeros(len(state))
        open_ = np.arange(len(state))
        while len(open_):
            code = state[open_] * self.words + word[open_]
            arc = np.minimum(np.searchsorted(self.arcs, code), len(self.arcs) - 1)
            found = self.arcs[arc] == code
            done, arc = open_[found], arc[found]
            total[done] += self.log_probability[arc]
            state[done] = self.target[arc]
            open_ = open_[~found]
            total[open_] += self.log_failure[state[open_]]
            state[open_] = self.fails_to[state[open_]]
        return state, total


def build_automaton(
    ngrams: list[NGrams], counts: list[np.ndarray], n_tokens: int, n_distinct: int, prior: float
) -> Automaton:
    """The part of the model that the given n-grams can reach; ``counts`` has how often each was seen.

    Every word leaves the first state by an arc, also words never seen, so that each step ends.
    """
    n_words, order = len(ngrams[0].keys), len(ngrams)
    states = np.cumsum([1, *(len(ngram.keys) for ngram in ngrams[:-1])])  # the first state of each length
    fails_to, failure = [np.zeros(1, np.int64)], [np.ones(1)]
    arcs, probabilities, targets = [], [], []
    shorter = None
    for size, (ngram, count) in enumerate(zip(ngrams, counts), 1):
        seen = count > 0
        if size == 1:
            probability = (count + 1) / (n_tokens + n_distinct + 1)
            suffix_state, code = np.zeros(n_words, np.int64), np.arange(n_words)
            has_arc = np.ones(n_words, bool)
        else:
            prefix, suffix = ngrams[size - 2].at[ngram.ends - 1], ngrams[size - 2].at[ngram.ends]
            probability = (count + prior * shorter[suffix]) / (counts[size - 2][prefix] + prior)
            suffix_state = states[size - 2] + suffix
            code = (states[size - 2] + prefix) * n_words + ngrams[0].at[ngram.ends]
            has_arc = seen
        own = states[size - 1] + np.arange(len(seen)) if size < order else suffix_state
        arcs.append(code[has_arc])
        probabilities.append(probability[has_arc])
        targets.append(np.where(seen, own, suffix_state)[has_arc].astype(np.int32))
        if size < order:
            fails_to.append(suffix_state)
            failure.append(prior / (count + prior))
        shorter = probability
        release_memory()
    arcs = np.concatenate(arcs)
    by_code = np.argsort(arcs)
    arcs = arcs[by_code]
    log_probability = np.concatenate(probabilities)[by_code]
    del probabilities
    np.log10(log_probability, out=log_probability)
    release_memory()
    return Automaton(
        n_words,
        arcs,
        log_probability,
        np.concatenate(targets)[by_code],
        np.concatenate(fails_to),
        np.log10(np.concatenate(failure)),
    )


def read_texts(automaton: Automaton, words: np.ndarray, first: np.ndarray, order: int) -> np.ndarray:
    """The log10 probability of each text, read from left to right.

    Long texts are cut into stretches that are read side by side. Each starts with the last words before it,
    which decide the state, but not the sum.
    """
    pieces = -(-np.diff(first) // STRETCH)
    text = np.repeat(np.arange(len(pieces)), pieces)
    begin = first[text] + (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * STRETCH
    end = np.minimum(begin + STRETCH, first[text + 1])
    at = np.maximum(begin - (order - 1), first[text])
    state, total = np.zeros(len(text), np.int64), np.zeros(len(text))
    reading = np.arange(len(text))
    while len(reading):
        state[reading], added = automaton.step(state[reading], words[at[reading]])
        total[reading] += np.where(at[reading] >= begin[reading], added, 0)
        at[reading] += 1
        reading = reading[at[reading] < end[reading]]
    return np.bincount(text, total, len(pieces))


def _learned(column: pa.ChunkedArray | pa.Array, first: np.ndarray) -> np.ndarray:
    """Whether the model learns from each token."""
    return np.repeat(column.to_numpy(zero_copy_only=False).astype(bool), np.diff(first))


def token_totals(docs: DataFrame, parts: int) -> tuple[int, int]:
    """How many tokens, and how many distinct ones, the model learns from."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, first = tokens_of(batch.column("text"))
            yield blocks(*np.unique(tokens[_learned(batch.column("learn"), first)], return_counts=True), parts)

    def total(block: pa.Table) -> pa.Table:
        keys, counts, _ = add_up(flat(block["keys"]), flat(block["counts"]))
        return pa.table({"tokens": [int(counts.sum())], "words": [len(keys)]})

    totals = docs.mapInArrow(count, BLOCK).groupBy("block").applyInArrow(total, "tokens long, words long")
    return tuple(n or 0 for n in totals.agg(F.sum("tokens"), F.sum("words")).first())


def score_texts(docs: DataFrame, learn: Column, order: int = ORDER, prior: float = PRIOR) -> DataFrame:
    """The log10 probability of each text of ``docs`` under a model of those rows for which ``learn`` is true.

    Tokens are the words between ASCII white space, capitals (A-Z) as small letters, and one end of text. Returns, for each row,
    ``doc_id``, ``learned``, ``n_tokens``, ``n_known`` (tokens the model has seen), ``train_tokens`` (all tokens it learned
    from), ``base_score`` (single words only) and ``score``.

    A null or empty text is just its end. Rows for which ``learn`` is null aren't learned from. Repeated rows
    count each time. Without any text to learn from, every token has probability 1. Other columns don't matter.
    """
    parts = parts_of(docs)
    docs = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    n_tokens, n_distinct = token_totals(docs, parts)
    placed = docs.withColumn("part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int"))

    def count(part: pa.Table) -> pa.Table:
        tokens, first = tokens_of(part["text"])
        learned = _learned(part["learn"], first)
        out = []
        for size, ngram in enumerate(ngrams_of(tokens, first, order), 1):
            seen = np.bincount(ngram.at[learned & (ngram.at >= 0)], minlength=len(ngram.keys))
            block = blocks(ngram.keys, seen, parts)
            same = lambda value: pa.array(np.full(len(block), value, np.int32))
            names = ["part", "size", *block.schema.names]
            out.append(pa.RecordBatch.from_arrays([same(part["part"][0].as_py()), same(size), *block.columns], names))
        return pa.Table.from_batches(out)

    def total(block: pa.Table) -> pa.Table:
        _, totals, place = add_up(flat(block["keys"]), flat(block["counts"]))
        sizes = np.concatenate([chunk.value_lengths().to_numpy() for chunk in block["keys"].chunks])
        bounds = np.append(0, np.cumsum(sizes)).astype(np.int32)
        release_memory()
        return pa.table([block["part"], block["size"], block["block"], lists(totals[place], bounds)], ["part", "size", "block", "counts"])

    def score(part: pa.Table, totals: pa.Table) -> pa.Table:
        tokens, first = tokens_of(part["text"])
        ngrams = list(ngrams_of(tokens, first, order))
        totals = totals.sort_by([("size", "ascending"), ("block", "ascending")])
        counts = np.split(flat(totals["counts"]), np.cumsum([len(ngram.keys) for ngram in ngrams])[:-1])
        words, text = ngrams[0].at, np.repeat(np.arange(len(first) - 1), np.diff(first))
        automaton = build_automaton(ngrams, counts, n_tokens, n_distinct, prior)
        release_memory()
        single = np.log10((counts[0] + 1) / (n_tokens + n_distinct + 1))
        columns = {
            "doc_id": part["doc_id"],
            "learned": part["learn"],
            "n_tokens": np.diff(first),
            "n_known": np.bincount(text, counts[0][words] > 0, len(first) - 1).astype(np.int64),
            "train_tokens": np.full(len(first) - 1, n_tokens),
            "base_score": np.bincount(text, single[words], len(first) - 1),
            "score": read_texts(automaton, words, first, order),
        }
        return pa.table(columns)

    counted = placed.groupBy("part").applyInArrow(count, f"part int, size int, {BLOCK}")
    totals = counted.groupBy("block").applyInArrow(total, "part int, size int, block int, counts array<bigint>")
    numbers = "n_tokens long, n_known long, train_tokens long, base_score double, score double"
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, learned boolean, {numbers}"
    return placed.groupBy("part").cogroup(totals.groupBy("part")).applyInArrow(score, schema)


def corpus_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all ``documents``; one in seven, by the CRC-32 of the id, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = score_texts(read_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), *scored.columns[2:])
