"""Stretches in which a text repeats the same few words over and over.

A run is a stretch of consecutive words with a smallest period: words that far apart are the same, and no
neighbouring word continues the stretch. Every run of at least three periods is found by a dictionary of basic
factors, which holds the stretches of 1, 2, 4, 8, ... words under one name for equal ones. A name of one length is
made of two names of half the length. In a run, the next occurrence of a factor that is at least as long as the period
follows exactly one period later. So for each length, the next occurrences within twice that length, which form
arithmetic progressions, propose periods. Each proposal is then extended word by word, and equal ones count once.

A factor that occurs once in its text can't be part of a longer one that occurs twice, so most texts are done with
after one or two lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotstream.llm.words import BYTE_CODES, Texts, mix, texts_of, word_bounds, word_hashes

#: Least number of words of a run.
SHORTEST = 24

#: Least number of periods that a run must hold. The search finds all runs only from three on.
FEWEST_PERIODS = 3

#: Capital letters differ from small ones here.
_CODES = BYTE_CODES.copy()
_CODES[65:91] = mix(BYTE_CODES[97:123])

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _equal_words(x: np.ndarray, y: np.ndarray) -> int:
    """How many leading words of two stretches of the same length are equal."""
    done, step = 0, 64
    while done < len(x):
        equal = x[done : done + step] == y[done : done + step]
        if not equal.all():
            return done + int(equal.argmin())
        done, step = done + step, step * 2
    return len(x)


def _proposals(words: np.ndarray, first: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Words from which a stretch occurs again soon after, and how many words later.

    ``first`` has the number of the first word of each text, and the number of all words.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    stop = first[1:][text]
    places, distances = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    size, names, at = 1, words, np.arange(len(words))
    while len(at):
        if size * 4 > shortest:  # shorter periods fill a run of the least length with longer factors too
            keys = names[at] ^ mix(text[at].astype(np.uint64))
            order = np.argsort(keys, kind="stable")
            same = keys[order][1:] == keys[order][:-1]
            here, after = at[order[:-1][same]], at[order[1:][same]]
            near = after - here <= 2 * size
            places.append(here[near])
            distances.append((after - here)[near])
            again = np.zeros(len(words), bool)
            again[here] = again[after] = True
        else:
            again = np.ones(len(words), bool)
        at = at[at + 2 * size <= stop[at]]
        at = at[again[at] & again[at + size]]
        longer = np.zeros(len(words), np.uint64)
        longer[at] = mix(names[at] * _FACTOR + names[at + size])
        names, size = longer, size * 2
    return np.concatenate(places), np.concatenate(distances)


def find_runs(
    words: np.ndarray, first: np.ndarray, shortest: int = SHORTEST, fewest: int = FEWEST_PERIODS
) -> np.ndarray:
    """Text, first word, length and period of each run, one row each, by text, then first word, then period.

    ``words`` has a hash of each word of some texts, ``first`` the number of the first word of each text, and the number
    of all words.
    """
    place, distance = _proposals(words, first, shortest)
    order = np.lexsort((place, distance))
    place, distance = place[order], distance[order]
    # Proposals of one period from neighbouring words belong to the same run.
    new = np.append(True, (np.diff(place) != 1) | (np.diff(distance) != 0))[: len(place)]
    found, last, known = [], 0, 0
    for at, period in zip(place[new].tolist(), distance[new].tolist()):
        if period == last and at < known:
            continue
        text = int(np.searchsorted(first, at, "right")) - 1
        begin, end = int(first[text]), int(first[text + 1])
        known = at + _equal_words(words[at : end - period], words[at + period : end])
        start = at - _equal_words(words[begin:at][::-1], words[begin + period : at + period][::-1])
        last, length = period, known + period - start
        if length >= max(shortest, fewest * period):
            found.append((text, start - begin, length, period))
    found = np.array(found, np.int64).reshape(-1, 4)
    return found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]


def _without(texts: Texts, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, kept: np.ndarray) -> pa.Array:
    """Each text's ``kept`` words, joined by single spaces."""
    number = np.flatnonzero(kept)
    text = np.searchsorted(first, number, "right") - 1
    more = np.append(text[1:] == text[:-1], False)[: len(number)]  # the white space after a word that isn't the last
    change = np.zeros(len(texts.data) + 1, np.int8)
    change[starts[number]] += 1
    change[ends[number] + more] -= 1
    inside = np.cumsum(change[:-1], dtype=np.int8).view(bool)
    data = texts.data.copy()
    data[ends[number[more]]] = 32
    offsets = np.append(0, np.cumsum(inside))[texts.offsets].astype(np.int32)
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(data[inside]))


def periodic_runs(docs: DataFrame, shortest: int = SHORTEST, fewest: int = FEWEST_PERIODS) -> DataFrame:
    """``docs`` with the ``runs`` of each ``text`` and the text ``collapsed`` to one period of each run.

    Words are what ASCII white space separates, and they are equal if all their characters are. ``runs`` lists ``start``
    (number of a word, from 0), ``length`` and ``period`` in words of every run of at least ``shortest`` words and
    ``fewest`` (three or more) periods, by start, then period. ``collapsed`` has all words but those that stand in a run after its first
    period, joined by single spaces.

    A null or empty text has no runs and collapses to an empty one. Rows that repeat are each returned. Columns of
    ``docs`` named like the new ones are replaced.
    """
    if fewest < 3:
        raise ValueError("runs of fewer than three periods can't all be found")
    others = [c for c in docs.columns if c not in ("runs", "collapsed")]
    docs = docs.select(*others)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column("text")):
                starts, ends, first = word_bounds(texts)
                text, start, length, period = find_runs(word_hashes(texts, starts, ends, _CODES), first, shortest, fewest).T
                kept = np.ones(len(starts), bool)
                for begin, end in zip((first[text] + start + period).tolist(), (first[text] + start + length).tolist()):
                    kept[begin:end] = False
                runs = pa.StructArray.from_arrays([pa.array(c) for c in (start, length, period)], ["start", "length", "period"])
                bounds = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
                rows = batch.slice(texts.first_row, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.ListArray.from_arrays(pa.array(bounds), runs), _without(texts, starts, ends, first, kept)],
                    [*others, "runs", "collapsed"],
                )

    added = "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    return docs.mapInArrow(find, StructType(docs.schema.fields + StructType.fromDDL(added).fields))


def _longest(runs: Column) -> Column:
    """The run that repeats its period most often; of several, the first."""
    more = lambda best, run: run["length"] * best["period"] > best["length"] * run["period"]
    return F.reduce(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(more(best, run), run).otherwise(best))


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the one with most periods, and digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    found = periodic_runs(docs.select("doc_id", "text")).withColumn("most", _longest(F.col("runs")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
