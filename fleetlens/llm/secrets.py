"""Secret scanning over an incremental ledger of blobs.

A blob is a distinct text, addressed by its SHA-256 digest, and every document
is a path to one.  The ledger records which rule version has scanned which
blob, so a later call scans only new pairs; findings are joined back to every
path by the digest, as doc_ids may repeat or be null.  Null texts count as empty.  Offsets are code points, ends exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import scratch_path

RULES_VERSION = 1
KINDS = ("assign", "access", "hex", "token", "key")
# Kind, pattern, group whose length counts, least length.
RULES = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
    ("token", re.compile(r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|eyJ[\w-]{10,}\.eyJ[\w-]{10,}\.[\w-]{10,}", re.A), 0, 1),
    ("key", re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]*-----END [A-Z ]*PRIVATE KEY-----"), 0, 1),
)
_SPANS = "array<struct<kind:string, start:int, end:int>>"


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) by start, then kind as listed."""
    found = []
    for rank, (kind, pattern, group, least) in enumerate(RULES):
        found += [(m.start(), rank, kind, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def _scan(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        spans = [[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t or "")] for t in frame["text"]]
        yield pd.DataFrame({"blob": frame["blob"], "version": RULES_VERSION, "spans": spans})


def _with_blob(docs: DataFrame) -> DataFrame:
    return docs.withColumn("blob", F.sha2(F.coalesce("text", F.lit("")), 256))


def _findings(docs: DataFrame, ledger: str | None = None) -> DataFrame:
    """(blob, spans) of every blob with a secret, after a scan of the texts that the ledger does not know."""
    spark = docs.sparkSession
    path = ledger or scratch_path(spark, "secret-ledger")
    form = f"blob string, version int, spans {_SPANS}"
    spark.createDataFrame([], form).write.mode("append").parquet(path)
    known = spark.read.schema(form).parquet(path).where(F.col("version") == RULES_VERSION)
    blobs = _with_blob(docs.select("text")).dropDuplicates(["blob"]).join(known.select("blob"), "blob", "left_anti")
    blobs.select("blob", "text").mapInPandas(_scan, form).write.mode("append").parquet(path)
    findings = spark.read.schema(form).parquet(path).where((F.col("version") == RULES_VERSION) & (F.size("spans") > 0))
    return findings.dropDuplicates(["blob"]).select("blob", "spans")


def scan_secrets(docs: DataFrame, ledger: str | None = None) -> DataFrame:
    """(doc_id, spans) for every document; ``ledger`` is the ledger's folder, a new one by default."""
    found = _findings(docs, ledger)
    return _with_blob(docs).select("doc_id", "blob").join(found, "blob", "left").select(
        "doc_id", F.coalesce("spans", F.from_json(F.lit("[]"), _SPANS)).alias("spans"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts, spans and a digest of the base findings for each document."""
    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of(*kinds: str):
        return F.filter("spans", lambda s: s.kind.isin(*kinds))

    return scan_secrets(docs).select(
        "doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in KINDS[:3]),
        F.sha2(joined(of(*KINDS[:3])), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def redact_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every found span replaced by ``mask`` and n_chars brought up to date."""
    @F.pandas_udf("string")
    def redacted(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, found in zip(texts, spans, strict=True):
            at, parts = 0, []
            for span in found:
                if span["end"] > at:
                    parts += [text[at:max(at, span["start"])], mask if span["start"] >= at else ""]
                    at = span["end"]
            out.append("".join(parts) + text[at:])
        return pd.Series(out, dtype=object)

    both = _with_blob(docs).join(_findings(docs).hint("shuffle_hash"), "blob", "left")
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(redacted(F.coalesce("text", F.lit("")), F.coalesce("spans", F.array())))
    return both.withColumn("text", text).withColumn("n_chars", F.when(F.col("spans").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long"))).select(docs.columns)
