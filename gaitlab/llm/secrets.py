"""Secret scans of versioned texts with a ledger of what was scanned before.

Each text is addressed by its SHA-256. A blob is scanned once per version of the
rules, however many documents or past versions hold it; findings are joined back to
all of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaitlab.llm.tables import read_table, small_or_shuffled

RULES_VERSION = "1"
FOUND = "array<struct<kind:string,start:long,end:long>>"
LEDGER_SCHEMA = f"blob binary, rules string, found {FOUND}"


class Rule(NamedTuple):
    """Leftmost matches of pattern that do not overlap; those whose group (0: all) is
    shorter than least characters are dropped after matching. The secret is the group span."""

    kind: str
    pattern: re.Pattern[str]
    group: int
    least: int
    span: int = 0


# What follows a run of token characters is looked at once for the run, not for each "eyJ" in it,
# so that the time grows with the text and not with its square.
JWT = re.compile(
    r"(?<![A-Za-z0-9_-])(?=[A-Za-z0-9_-]++\.[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-])"
    r"[A-Za-z0-9_-]*?\b(eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]++)"
)
RULES = (
    Rule(
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        6,
    ),
    Rule("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    Rule("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
    Rule("pem", re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?"), 0, 1),
    Rule("jwt", JWT, 0, 1, span=1),
)
BASE_KINDS = ("assign", "access", "hex")


def find_secrets(text: str, rules: tuple[Rule, ...] = RULES) -> list[dict]:
    """Spans of a text in code points, by start and then in the order of the rules."""
    found = [
        (match.start(rule.span), order, match.end(rule.span), rule.kind)
        for order, rule in enumerate(rules)
        for match in rule.pattern.finditer(text)
        if match.end(rule.group) - match.start(rule.group) >= rule.least
    ]
    return [{"kind": kind, "start": start, "end": end} for start, _, end, kind in sorted(found)]


def address(text: Column) -> Column:
    """SHA-256 of a text; a null text is an empty one."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def scan_new_blobs(
    docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES, version: str = RULES_VERSION
) -> DataFrame:
    """Ledger rows (blob, rules, found) for texts that ledger lacks under this version.

    docs has a text column. Append the result to the ledger. An empty table gives none.
    """
    blobs = docs.select(address(F.col("text")).alias("blob"), "text").groupBy("blob").agg(F.first("text").alias("text"))
    if ledger is not None:
        blobs = blobs.join(ledger.where(F.col("rules") == version).select("blob"), "blob", "left_anti")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = [find_secrets(text.as_py() or "", rules) for text in batch.column("text")]
            versions = pa.array([version] * len(found), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("blob"), versions, pa.array(found, kind)], ["blob", "rules", "found"])

    return blobs.mapInArrow(scan, LEDGER_SCHEMA)


def secrets_by_document(docs: DataFrame, ledger: DataFrame, version: str = RULES_VERSION) -> DataFrame:
    """docs without text, plus found: the spans that the ledger holds for its text."""
    known = ledger.where((F.col("rules") == version) & (F.size("found") > 0)).select(F.col("blob").alias("_blob"), "found")
    paths = docs.drop("found").withColumn("_blob", address(F.col("text"))).drop("text")
    none = F.array().cast(FOUND)
    return paths.join(known, "_blob", "left").drop("_blob").withColumn("found", F.coalesce("found", none))


def redact_secrets(docs: DataFrame, ledger: DataFrame, version: str = RULES_VERSION) -> DataFrame:
    """docs with every found span of text replaced by its kind in brackets.

    Overlapping spans are replaced together, under the kind of the first. ledger is
    read twice, so pass a checkpointed or written table.
    """
    known = ledger.where((F.col("rules") == version) & (F.size("found") > 0)).select(F.col("blob").alias("_blob"), F.col("found").alias("_found"))
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))

    def step(done: Column, span: Column) -> Column:
        between = F.substring(F.col("text"), done["at"].cast("int") + 1, (span["start"] - done["at"]).cast("int"))
        fresh = F.concat(done["out"], between, F.lit("["), span["kind"], F.lit("]"))
        return F.struct(
            F.when(span["start"] >= done["at"], fresh).otherwise(done["out"]).alias("out"),
            F.greatest(done["at"], span["end"]).alias("at"),
        )

    rest = lambda done: F.concat(done["out"], F.substring(F.col("text"), done["at"].cast("int") + 1, F.length("text")))
    joined = docs.withColumn("_blob", address(F.col("text"))).join(small_or_shuffled(known), "_blob", "left")
    clean = F.when(F.col("_found").isNull(), F.col("text")).otherwise(F.aggregate("_found", start, step, rest))
    return joined.withColumn("text", clean).select(docs.columns)


def _told(spans: Column) -> Column:
    part = lambda span: F.concat_ws(":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))
    return F.array_join(F.transform(spans, part), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind and all spans, in code points."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = secrets_by_document(docs, scan_new_blobs(docs))
    count = lambda kind: F.size(F.filter("found", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda span: span["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(_told(base).cast("binary"), 256).alias("base_sha256"), _told(F.col("found")).alias("spans")
    )
