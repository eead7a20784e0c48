"""Secret scans: find credential-like strings and judge them by who else holds them.

Every text is searched with built-in regular-expression functions for several kinds
of candidate. A credential pasted from a manual occurs with many owners, a leaked one with
its owner alone. So the hashes of all candidates are aggregated over the corpus by
distinct repositories and owners, and each candidate is judged:

* ``example``: held by several owners and in still more repositories, a widely copied sample;
* ``dull``: held by few, but made of too few different characters to be live;
* ``live``: held by few and looking like a real credential.

Defined results: NULL and empty texts hold no candidate; a NULL owner or repository
counts as one owner or repository of its own; repeated rows are each reported and count
once as holders; texts of any length are searched whole; an empty table gives an empty
result; further columns are ignored.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from xrefspark.llm.documents import read_table, whole_row, whole_text, with_text
from xrefspark.session import checkpoint_root


class Kind(NamedTuple):
    """A kind of candidate; ``group`` is the part of a match that is the credential.

    ``mark`` is a text that every match holds, to pass over most texts quickly.
    """

    name: str
    pattern: str
    group: int
    least: int
    mark: str = ""


#: Kinds that are counted and hashed in columns of their own.
BASE_KINDS = (
    Kind(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Kind("access", r"AKIA[A-Z0-9]{16,}", 0, 20, "AKIA"),
    Kind("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: All kinds: also credentials known by their shape, without a keyword before them.
KINDS = (
    *BASE_KINDS,
    Kind(
        "token",
        r"(?<![A-Za-z0-9])(?:gh[opsur]_[A-Za-z0-9]{20,}|github_pat_[A-Za-z0-9_]{20,}|glpat-[A-Za-z0-9_-]{20,}"
        r"|[rs]k_(?:live|test)_[A-Za-z0-9]{16,}|xox[abeoprs]-[A-Za-z0-9-]{10,}|npm_[A-Za-z0-9]{36,}"
        r"|hf_[A-Za-z0-9]{30,}|AIza[A-Za-z0-9_-]{35,}|sk-[A-Za-z0-9_-]{32,}|ASIA[A-Z0-9]{16,})",
        0,
        14,
    ),
    Kind("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]*\.[A-Za-z0-9_-]+(?:\.[A-Za-z0-9_-]+){0,2}", 0, 20, "eyJ"),
    # A block that breaks off ends with its last line of key material. Its possessive repeats
    # need no stack, however long the block is.
    Kind(
        "private_key",
        r"-----BEGIN (?:[A-Z0-9]{1,20} ){0,4}PRIVATE KEY(?: BLOCK)?-----"
        r"(?:[\s\S]*?-----END (?:[A-Z0-9]{1,20} ){0,4}PRIVATE KEY(?: BLOCK)?-----"
        r"|(?:(?:\s|\\[nr])*+[A-Za-z0-9+/=]{16,}+)*+)",
        0,
        27,
        "PRIVATE KEY",
    ),
)

#: Owners and repositories from which on a string counts as a widely copied example. A team
#: of three that shares a key in one repository each is none yet.
EXAMPLE_OWNERS = 3
EXAMPLE_REPOSITORIES = 4
#: Different characters a live credential has at least.
LIVE_CHARACTERS = 6
REPLACEMENT = "[removed]"

SPAN = "struct<start:int,kind:int,stop:int,value:string>"


def _spans(text: Column, order: int, kind: Kind) -> Column:
    """Places of one kind: split() gives what stands between the matches, so the lengths of both add up to positions."""
    pattern = F.lit(kind.pattern)
    parts = F.arrays_zip(
        F.transform(F.split(text, kind.pattern, -1), lambda s: F.char_length(s)).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(kind.group)).alias("value"),
    )
    none = F.array().cast(f"array<{SPAN}>")

    def step(acc: Column, part: Column) -> Column:
        start = acc["at"] + part["gap"]
        stop = start + F.coalesce(F.char_length(part["match"]), F.lit(0))
        span = F.struct(
            start.alias("start"), F.lit(order).alias("kind"), stop.alias("stop"), part["value"].alias("value")
        )
        long_enough = F.coalesce(F.char_length(part["value"]) >= kind.least, F.lit(False))
        return F.struct(
            stop.alias("at"),
            F.when(long_enough, F.array_append(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"),
        )

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda acc: acc["spans"])
    may_match = text.contains(kind.mark) if kind.mark else text.rlike(kind.pattern)
    return F.when(may_match, found).otherwise(none)


def candidates(text: Column) -> Column:
    """All candidates of a text, by start and then kind; positions are code points, the end exclusive."""
    return F.array_sort(F.concat(*[_spans(text, i, kind) for i, kind in enumerate(KINDS)]))


def ownership(held: DataFrame) -> DataFrame:
    """One row per credential hash of ``held`` (hash, characters, owner, repository), with its verdict.

    Steps of aggregation with map-side combining keep a credential that a third of all
    rows holds from landing in one task.
    """
    return (
        held.groupBy("hash", "owner", "repository")
        .agg(F.max("characters").alias("characters"))
        .groupBy("hash", "owner")
        .agg(F.max("characters").alias("characters"), F.count(F.lit(1)).alias("repositories"))
        .groupBy("hash")
        .agg(
            F.max("characters").alias("characters"),
            F.count(F.lit(1)).alias("n_owners"),
            F.sum("repositories").alias("n_repositories"),
        )
        .withColumn(
            "verdict",
            F.when((F.col("n_owners") >= EXAMPLE_OWNERS) & (F.col("n_repositories") >= EXAMPLE_REPOSITORIES), "example")
            .when(F.col("characters") < LIVE_CHARACTERS, "dull")
            .otherwise("live"),
        )
    )


def judge_spans(found: DataFrame, key: str) -> DataFrame:
    """Per ``key``: its spans with the verdict and the holders of each, as ``judged``.

    ``found`` has ``key``, ``spans``, ``owner`` and ``repository``. The join on the
    credential's hash is a plain one, whose hot values adaptive execution splits.
    """
    held = found.select(key, "owner", "repository", F.explode("spans").alias("span")).select(
        key,
        "owner",
        "repository",
        "span",
        F.sha2("span.value", 256).alias("hash"),
        F.size(F.array_distinct(F.split("span.value", ""))).alias("characters"),
    )
    # Stored, so that the join has a shuffle of its own on both sides and can split hot hashes.
    verdicts = ownership(held).select("hash", "verdict", "n_owners", "n_repositories").checkpoint()
    return (
        held.join(verdicts, "hash")
        .groupBy(key)
        .agg(
            F.array_sort(
                F.collect_list(F.struct("span.start", "span.kind", "span.stop", "verdict", "n_owners", "n_repositories"))
            ).alias("judged")
        )
    )


def _written(spans: Column) -> Column:
    names = F.array(*[F.lit(k.name) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ","
    )


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the credentials it holds and how many of them look live.

    The source of a document is its owner; the owner's documents of one language are
    one repository.
    """
    checkpoint_root(spark)
    docs = read_table(spark, tables_dir, "documents")
    found = (
        docs.select(
            "doc_id",
            F.col("source").alias("owner"),
            F.col("lang").alias("repository"),
            candidates(whole_text()).alias("spans"),
        )
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
    )
    some = found.where(F.size("spans") > 0)
    judged = judge_spans(some, "row")
    with_verdicts = some.join(judged, "row").unionByName(
        found.where(F.size("spans") == 0), allowMissingColumns=True
    )

    def of_kind(i: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == i)).cast("bigint")

    def with_verdict(name: str) -> Column:
        return F.filter(F.coalesce("judged", F.array()), lambda s: s["verdict"] == name)

    # In the order of the spans: "owners/repositories".
    holders = F.array_join(
        F.transform("judged", lambda s: F.concat_ws("/", s["n_owners"].cast("string"), s["n_repositories"].cast("string"))),
        ",",
    )
    written = _written(F.col("spans"))
    return with_verdicts.select(
        "doc_id",
        *[of_kind(i).alias(f"n_{kind.name}") for i, kind in enumerate(BASE_KINDS)],
        F.sha2(_written(F.filter("spans", lambda s: s["kind"] < len(BASE_KINDS))), 256).alias("base_sha256"),
        written.alias("spans"),
        _written(with_verdict("live")).alias("live_spans"),
        _written(with_verdict("example")).alias("example_spans"),
        holders.alias("holders"),
    )


def remove_live(docs: DataFrame) -> DataFrame:
    """``docs`` with live credentials replaced in the text; everything else stays as it is.

    Only the few texts that hold a candidate are shuffled.
    """
    checkpoint_root(docs.sparkSession)
    found = whole_row(
        docs, F.col("source").alias("owner"), F.col("lang").alias("repository"), candidates(whole_text()).alias("spans")
    )
    clean = found.where(F.size("spans") == 0)
    some = found.where(F.size("spans") > 0).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    live = judge_spans(some, "row").select("row", F.filter("judged", lambda s: s["verdict"] == "live").alias("live"))
    text = F.col("_doc.text")

    def step(acc: Column, span: Column) -> Column:
        """Copy what stands before the span; overlapping spans merge."""
        gap = F.substring(text, acc["at"] + 1, F.greatest(span["start"] - acc["at"], F.lit(0)))
        mark = F.when(span["start"] >= acc["at"], F.lit(REPLACEMENT)).otherwise(F.lit(""))
        return F.struct(
            F.greatest(acc["at"], span["stop"]).alias("at"), F.array_append(acc["out"], F.concat(gap, mark)).alias("out")
        )

    cleaned = F.aggregate(
        "live",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out")),
        step,
        lambda acc: F.concat(F.array_join(acc["out"], ""), F.substring(text, acc["at"] + 1, F.char_length(text))),
    )
    changed = some.join(live, "row").select(with_text(docs, cleaned).alias("_doc"))
    return clean.select("_doc.*").unionByName(changed.select("_doc.*"))
