"""Finding secrets in texts, each distinct text and rule version scanned once.

Every version of every document is addressed by the SHA-256 of its text. A
ledger in the shared folder holds the findings of the texts scanned so far,
per version of the rules; only texts that it lacks are read again, and their
findings are joined back to all documents that hold the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.stages import shuffles_dropped, unused_name
from pricelens.llm.words import text_blocks

RULES_VERSION = 2
#: The rest of a private key after its first line: up to the matching last line, or without one all lines of base64.
KEY_REST = (
    r"(?:[^-]*+(?:-(?!----BEGIN )[^-]*+)*?-----END \1PRIVATE KEY-----"
    r"|(?:(?:\s|\\[nr])+(?:Proc-Type|DEK-Info):\x20*[^\s\\]+)*(?:(?:\s|\\[nr])+[A-Za-z0-9+/]{16,}={0,2})*"
    r"(?:(?<=[A-Za-z0-9+/]{64})\x20*(?:\r?\n|(?:\\r)?\\n)\x20*(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=|[A-Za-z0-9+/]{4})(?=\x20*(?:[\r\n\\\"']|$)))?)"
)
#: (kind, pattern, group whose length counts, least length, texts of which one is in every match once in lower case)
RULES = [
    ("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, ["passw", "secret", "token", "api"]),
    ("access", r"AKIA[A-Z0-9]+", 0, 20, ["akia"]),
    ("hex", r"[0-9a-f]+", 0, 24, []),
    ("private_key", r"-----BEGIN ([A-Z ]*)PRIVATE KEY-----" + KEY_REST, 0, 0, ["private key-----"]),
    ("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", 0, 0, ["eyj"]),
    ("host_token", r"(?:gh[pousr]_|glpat-|xox[abprs]-)[A-Za-z0-9_-]+", 0, 20, ["ghp_", "gho_", "ghu_", "ghs_", "ghr_", "glpat-", "xox"]),
    ("url_login", r"[a-z][a-z0-9+.-]{1,20}://[^\s:/@]+:[^\s:/@]+@", 0, 0, ["://"]),
]
BASE_KINDS = ("assign", "access", "hex")
LONG_HEX = re.compile(r"[0-9a-f]{24,}")
SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
SPANS = "array<struct<kind: string, start: int, end: int>>"
_compiled = [(k, re.compile(p, re.ASCII | re.IGNORECASE if k == "assign" else re.ASCII), g, n, near) for k, p, g, n, near in RULES]


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all secrets by start, then in the order of the rules; in code points, end exclusive."""
    found, lower = [], text.lower()
    for order, (kind, pattern, group, least, near) in enumerate(_compiled):
        if kind == "hex":
            # Runs are maximal, so those long enough can be looked for at once.
            found += [(m.start(), order, kind, m.end()) for m in LONG_HEX.finditer(text)]
        elif any(n in lower for n in near):
            found += [(m.start(), order, kind, m.end()) for m in pattern.finditer(text) if len(m[group]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def scan_texts(blobs: DataFrame) -> DataFrame:
    """The secrets of each text: blob and its spans."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t.decode())] for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column("blob"), pa.array(spans, pa.list_(SPAN))], ["blob", "spans"])

    return blobs.select("blob", "text").mapInArrow(scan, f"blob binary, spans {SPANS}")


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """The findings so far; none if nothing was scanned yet."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(ledger)
    if folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.read.schema(f"blob binary, rules int, spans {SPANS}").parquet(ledger)
    return spark.createDataFrame([], f"blob binary, rules int, spans {SPANS}")


def scan_documents(docs: DataFrame, ledger: str, rules: int = RULES_VERSION) -> DataFrame:
    """Scan the texts that the ledger lacks, and return the secrets of every row.

    Returns doc_id, blob (SHA-256 of the text) and spans. A null text counts as
    empty and has no secrets. Rows that repeat a document id are versions of it;
    each gets its own findings. ``ledger`` is a folder in shared storage, which
    grows with each call; a run that fails leaves at most whole findings there,
    and repeating it is safe.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    versions = docs.select(F.col("doc_id").cast("long"), F.unhex(F.sha2(text, 256)).alias("blob"), text.alias("text"))
    known = read_ledger(spark, ledger).where(F.col("rules") == rules)
    unseen = versions.dropDuplicates(["blob"]).join(known.select("blob"), "blob", "left_anti")
    with shuffles_dropped(spark):
        scan_texts(unseen).withColumn("rules", F.lit(rules)).select("blob", "rules", "spans").write.mode("append").parquet(ledger)
    found = read_ledger(spark, ledger).where((F.col("rules") == rules) & (F.size("spans") > 0)).dropDuplicates(["blob"])
    return (
        versions.select("doc_id", "blob")
        .join(found.select("blob", "spans"), "blob", "left")
        .select("doc_id", "blob", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))
    )


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each secret, or run of overlapping secrets, replaced by its kind in brackets."""
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_documents(docs: DataFrame, ledger: str) -> DataFrame:
    """The documents with their secrets replaced, all columns kept and n_chars brought up to date.

    The findings come from the ledger, which gets those of new texts first.
    """
    scan_documents(docs, ledger)
    found = read_ledger(docs.sparkSession, ledger).where((F.col("rules") == RULES_VERSION) & (F.size("spans") > 0))
    blob, spans = unused_name(docs, "blob"), unused_name(docs, "spans")
    found = found.dropDuplicates(["blob"]).select(F.col("blob").alias(blob), F.col("spans").alias(spans))
    marked = docs.withColumn(blob, F.unhex(F.sha2("text", 256))).join(found, blob, "left").drop(blob)

    @F.pandas_udf("string")
    def replaced(text, spans):
        return text.combine(spans, lambda t, s: redact(t, [(x["kind"], x["start"], x["end"]) for x in s]))

    clean = marked.where(F.col(spans).isNull())
    mended = marked.where(F.col(spans).isNotNull()).withColumn("text", replaced("text", spans))
    if "n_chars" in docs.columns:
        mended = mended.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns).unionAll(mended.select(docs.columns))
