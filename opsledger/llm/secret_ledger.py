"""Secret scans over versioned texts with a ledger of what was scanned.

Every text is addressed by its SHA-256, whatever path or version it stands under.
The ledger keeps, for each pair of address and rule version, the secrets found.
A scan reads only texts whose pair is new, and findings are joined back to every
row that holds the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.llm.staging import stage

# Change the version whenever a rule changes, so that known texts are scanned again.
RULE_VERSION = "2"
KINDS = ("assign", "access", "hex")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_KEYWORD = re.compile(r"passw|secret|token|api_?key", re.IGNORECASE | re.ASCII)

SPANS = "array<struct<kind:string,start:int,end:int>>"
LEDGER = f"digest string, rule_version string, spans {SPANS}"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """Secrets in ``text`` as start, end (in characters) and kind, in order.

    ``assign``: a value of six or more characters given to a name such as password or
    token. ``access``: an access key id of twenty or more. ``hex``: a run of
    twenty-four or more lower-case hexadecimal digits.
    """
    found = []
    if ("=" in text or ":" in text) and _KEYWORD.search(text):
        found += [(*match.span(), 0) for match in _ASSIGN.finditer(text) if len(match[2]) >= 6]
    if "AKIA" in text:
        found += [(*match.span(), 1) for match in _ACCESS.finditer(text) if len(match[0]) >= 20]
    found += [(*match.span(), 2) for match in _HEX.finditer(text)]
    found.sort(key=lambda span: (span[0], span[2]))
    return [(start, end, KINDS[kind]) for start, end, kind in found]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [
            [{"kind": kind, "start": start, "end": end} for start, end, kind in find_secrets(text.as_py() or "")]
            for text in batch["text"]
        ]
        yield pa.RecordBatch.from_arrays([batch["digest"], pa.array(spans, _SPANS)], ["digest", "spans"])


def read_ledger(spark, ledger: str) -> DataFrame:
    """All entries: ``digest, rule_version, spans``; none for a ledger that does not exist yet."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(ledger)
    known = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
    return spark.read.schema(LEDGER).parquet(ledger) if known else spark.createDataFrame([], LEDGER)


def scan_versions(versions: DataFrame, ledger: str, folder: str, rule_version: str = RULE_VERSION) -> DataFrame:
    """Scan new texts, add them to the ledger, and return ``doc_id, digest, spans`` for every row.

    ``versions`` has ``doc_id`` and ``text``; NULL counts as empty. Rows that share a text
    share its findings, also where they repeat a ``doc_id``.
    """
    text = F.coalesce("text", F.lit(""))
    texts = versions.select("doc_id", text.alias("text"), F.sha2(text, 256).alias("digest"))
    addresses = stage(texts.select("doc_id", "digest"), folder, "addresses")
    known = read_ledger(versions.sparkSession, ledger).where(F.col("rule_version") == rule_version)
    unseen = addresses.join(known, "digest", "left_anti").groupBy("digest").agg(F.min("doc_id").alias("carrier"))
    unseen = stage(unseen, folder, "unseen")
    once = texts.join(
        unseen.withColumnRenamed("digest", "unseen_digest"),
        F.col("doc_id").eqNullSafe(F.col("carrier")) & (F.col("digest") == F.col("unseen_digest")),
        "left_semi",
    )
    found = once.select("digest", "text").mapInArrow(_scan, f"digest string, spans {SPANS}").dropDuplicates(["digest"])
    found.select("digest", F.lit(rule_version).alias("rule_version"), "spans").write.mode("append").parquet(ledger)
    entries = read_ledger(versions.sparkSession, ledger).where(F.col("rule_version") == rule_version)
    return addresses.join(entries.select("digest", "spans"), "digest")
