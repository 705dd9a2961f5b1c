r"""Secrets in documents: single patterns, and credentials whose parts stand near each other.

Some strings are worth reporting wherever they stand (``PATTERNS``). Others, such as a user name, an
address or a short value called "pass", are common and harmless alone (``WEAK_PATTERNS``). They are
reported only when a complementary part of a credential starts within ``SCOPE`` characters: an
identifier or an endpoint needs a secret, a weak secret needs an identifier or an endpoint. That is
an interval join within each document, on cells of ``SCOPE`` characters; each cell is summed up in its
first and last part before the join, so no pairs of parts are formed.

Only Spark expressions are used. Texts never leave the scan: what is shuffled are spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotstream.llm.tables import Workspace, read_table

#: Characters within which the parts of one credential stand.
SCOPE = 400

#: kind -> (pattern, group whose length counts, least length, part of a credential that it is)
PATTERNS = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
        "secret",
    ),
    # A longer minimum inside these two patterns gives the same matches as filtering them later,
    # because each matches a whole run of letters and digits.
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16, "identifier"),
    "hex": (r"[0-9a-f]{32,}", 0, 32, "secret"),
}

WEAK_PATTERNS = {
    "endpoint": (r"""(?i:https?|postgres(?:ql)?|mysql|mongodb|redis|amqp|ftp)://[^\x00-\x20"'<>]+""", 0, 1, "endpoint"),
    "user": (
        r"""\b(?i:client_?id|account_?id|user_?name|user|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@+-]{3,}""",
        0,
        1,
        "identifier",
    ),
    "key": (r"""\b(?i:pass|pwd|auth|private_key|secret_key|key)["']?\x20*[:=]\x20*["']?[^\x00-\x20"']{4,}""", 0, 1, "secret"),
}

KINDS = {**PATTERNS, **WEAK_PATTERNS}


def _matches(kind: str) -> Column:
    """Every match of a kind in ``text``, in order, with the number of characters before it.

    The characters are counted from the end of the previous match, as splitting at the pattern gives
    them. The text is searched again for them only if it has a match at all.
    """
    pattern, group, least, _ = KINDS[kind]
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    between = F.split("text", pattern, -1)
    row = lambda match, before: F.struct(
        F.lit(kind).alias("kind"),
        F.length(before).alias("before"),
        F.length(match).alias("length"),
        (F.length(F.regexp_extract(match, pattern, group)) >= least).alias("holds"),
    )
    empty = F.expr("cast(array() as array<struct<kind:string,before:int,length:int,holds:boolean>>)")
    return F.when(F.col("text").rlike(pattern), F.zip_with(found, F.slice(between, 1, F.size(found)), row)).otherwise(empty)


def find_spans(docs: DataFrame) -> DataFrame:
    """Every span of every kind, and one row without a kind for each document.

    Returns ``row_id`` (one per row of ``docs``), ``doc_id``, ``kind``, ``start`` and ``end`` (code points,
    end exclusive).
    """
    texts = docs.select(
        F.monotonically_increasing_id().alias("row_id"), "doc_id", F.coalesce("text", F.lit("")).alias("text")
    )
    marker = F.expr("array(struct(cast(null as string) as kind, 0 as before, 0 as length, true as holds))")
    found = texts.select(
        "row_id", "doc_id", F.posexplode(F.concat(marker, *map(_matches, KINDS))).alias("nth", "match")
    ).select("row_id", "doc_id", "nth", "match.*")
    so_far = Window.partitionBy("row_id", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum((F.col("before") + F.col("length")).cast("long")).over(so_far)
    return (
        found.withColumn("end", end)
        .where("holds")
        .select("row_id", "doc_id", "kind", (F.col("end") - F.col("length")).alias("start"), "end")
    )


def link_parts(spans: DataFrame) -> DataFrame:
    """Rows of ``spans`` to report: strong kinds, and weak ones near a complementary part."""
    part_of = F.create_map(*(F.lit(x) for kind, spec in KINDS.items() for x in (kind, spec[3])))
    parts = spans.where("kind is not null").withColumns(
        {"part": part_of[F.col("kind")], "cell": F.floor(F.col("start") / SCOPE)}
    )
    cells = (
        parts.groupBy("row_id", "cell", F.when(F.col("part") == "secret", "secret").otherwise("place").alias("other"))
        .agg(F.min("start").alias("first"), F.max("start").alias("last"))
        .withColumn("cell", F.explode(F.array(*(F.col("cell") + step for step in (-1, 0, 1)))))
    )
    weak = parts.where(F.col("kind").isin(*WEAK_PATTERNS)).withColumn(
        "other", F.when(F.col("part") == "secret", "place").otherwise("secret")
    )
    near = (F.col("last") >= F.col("start") - SCOPE) & (F.col("first") <= F.col("start") + SCOPE)
    on = [weak[c] == cells[c] for c in ("row_id", "cell", "other")]
    linked = weak.join(cells, [*on, near], "left_semi").select(spans.columns)
    return spans.where(F.col("kind").isNull() | F.col("kind").isin(*PATTERNS)).unionByName(linked)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of each document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per row of
    ``docs``, repeated rows included: ``doc_id``; ``n_assign``, ``n_access`` and ``n_hex``; ``base_sha256``,
    the SHA-256 of the spans of these three kinds; and ``spans``, all spans, those of linked weak
    candidates included. A span reads ``kind:start:end``; spans are ordered by start, then kind, and
    joined by commas. A null or empty text has no spans.
    """
    workspace = Workspace(docs.sparkSession, "secrets")
    spans = link_parts(workspace.store(find_spans(docs)))
    order = F.create_map(*(F.lit(x) for rank, kind in enumerate(KINDS) for x in (kind, rank)))
    entry = F.when(F.col("kind").isNotNull(), F.struct("start", order[F.col("kind")].alias("rank"), "end", "kind"))
    text = lambda rows: F.array_join(
        F.transform(rows, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    collected = spans.groupBy("row_id", "doc_id").agg(
        *(F.count(F.when(F.col("kind") == kind, 1)).alias(f"n_{kind}") for kind in PATTERNS),
        F.array_sort(F.collect_list(entry)).alias("found"),
    )
    base = F.filter("found", lambda s: s["rank"] < len(PATTERNS))
    return collected.select(
        "doc_id",
        *(f"n_{kind}" for kind in PATTERNS),
        F.sha2(text(base), 256).alias("base_sha256"),
        text(F.col("found")).alias("spans"),
    )


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document in ``documents``."""
    return scan_secrets(read_table(spark, folder, "documents"))
