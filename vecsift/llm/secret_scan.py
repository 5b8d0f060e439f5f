"""Secret scanning with a ledger of contents already scanned.

Every version of a document is addressed by the SHA-256 of its content, so a
copy, a rename or a revert is the same blob.  The ledger, a Parquet folder,
records each blob with the rule version that scanned it and what was found.  A
scan reads only pairs of blob and rule version that the ledger lacks, then
joins the findings back to all documents.  Everything is a built-in expression.

A span is where a match lies, in code points, its end exclusive.  Rules find
their matches from left to right without overlap; spans of different kinds may
overlap.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root, materialize
from ..sources import files
from ..sources.tables import read_table
from .columns import BROADCAST_ROWS, bind, whole_text


@dataclass(frozen=True)
class Rule:
    """A kind of secret: ``pattern`` with the secret as group ``group``, at least ``least`` long."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# A private key in text armour: from the BEGIN line to its END line, whatever lies between. Without an END
# line, the span covers the headers, the runs of key characters and the short last lines that follow. Gaps
# between runs may hold line breaks, also escaped ones, and marks of quotes, comments or indentation.
# Repeated groups are possessive, which Java matches without recursion, so a key may have any length.
_ARMOUR = r"[A-Z0-9 ]{0,40}PRIVATE KEY(?: BLOCK)?-----"
_GAP = r"(?:[\s\p{Z}\p{Punct}&&[^-]]|\\[nr]|-(?!----)){0,40}+"
PRIVATE_KEY = (
    rf"-----BEGIN {_ARMOUR}(?:"
    rf"(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END {_ARMOUR}"
    rf"|(?:{_GAP}(?:(?:Proc-Type|DEK-Info): [A-Z0-9,-]++|(?:Version|Comment|Hash|Charset|MessageID): [^\r\n\\]*+))*+"
    rf"(?:{_GAP}[A-Za-z0-9+/=]{{16,}}+)*+"
    rf"(?:{_GAP}(?=[A-Za-z]*+(?:[0-9+/=]|[\x20\t]*+(?:[\r\n\"'\\]|\z)))[A-Za-z0-9+/=]++){{0,2}}+)"
)

# Kinds in the order that breaks ties between spans with the same start.
RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("keyblock", PRIVATE_KEY),
    Rule("webtoken", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)

# To be raised with any change of RULES, so that contents are scanned again.
RULE_VERSION = 3

# Tasks over which the copies of one text are spread.
SALTS = 32

SPANS = "array<struct<start:int,rule:int,end:int>>"
LEDGER = f"blob string, rule_version int, spans {SPANS}"


def _matches(text: Column, number: int, rule: Rule) -> Column:
    """Spans of one rule.

    Splitting at the matches gives the text between them; adding up the lengths of
    both gives each match's place.
    """
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    secrets = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else found
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("before"), found.alias("match"), secrets.alias("secret")
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["before"])
        end = begin + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(number).alias("rule"), end.alias("end"))
        wanted = part["match"].isNotNull() & (F.length(part["secret"]) >= rule.least)
        return F.struct(end.alias("at"), F.when(wanted, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    spans = F.aggregate(parts, start, step, lambda state: state["spans"])
    return F.when(text.rlike(rule.pattern), spans).otherwise(F.array().cast(SPANS))


def find_spans(text: Column) -> Column:
    """All spans of a text by start, then rule; a null text has none."""
    return F.array_sort(F.concat(*[_matches(whole_text(text), i, rule) for i, rule in enumerate(RULES)]))


def scan_blobs(docs: DataFrame, ledger: str, text: str = "text") -> None:
    """Scan the contents of ``docs`` that ``ledger`` lacks under this rule version, and record them."""
    blobs = docs.select(F.sha2(whole_text(F.col(text)), 256).alias("blob"), whole_text(F.col(text)).alias("content"))
    # Copies are dropped first, in each task and then in all, so that they never meet in the join.
    unseen = blobs.groupBy("blob").agg(F.first("content").alias("content"))
    if files.exists(docs.sparkSession, ledger):
        unseen = unseen.join(read_findings(docs.sparkSession, ledger).select("blob"), "blob", "left_anti")
    found = unseen.select("blob", F.lit(RULE_VERSION).alias("rule_version"), find_spans(F.col("content")).alias("spans"))
    found.write.mode("append").parquet(ledger)


def read_findings(spark: SparkSession, ledger: str) -> DataFrame:
    """``blob, spans`` of everything scanned under this rule version, one row per blob.

    Two scans at the same time may both record a blob; their findings are equal.
    """
    return spark.read.schema(LEDGER).parquet(ledger).where(F.col("rule_version") == RULE_VERSION).dropDuplicates(["blob"]).select("blob", "spans")


def scan_secrets(docs: DataFrame, ledger: str, text: str = "text", into: str = "secret_spans") -> DataFrame:
    """All rows and columns, with the spans of the whole text in column ``into``.

    A null text is read as empty and has no spans.  Repeated rows are scanned once
    and each get their own row.  An existing column ``into`` is replaced.  Blobs with findings
    are sent to all documents if they are few; else copies of one text are spread over
    ``SALTS`` tasks.
    """
    scan_blobs(docs, ledger, text)
    hits = materialize(read_findings(docs.sparkSession, ledger).where(F.size("spans") > 0).select(
        F.col("blob").alias("_blob"), F.col("spans").alias("_spans")
    ))
    addressed = docs.withColumn("_blob", F.sha2(whole_text(F.col(text)), 256))
    on = ["_blob"]
    if hits.agg(F.count(F.lit(1)) + F.coalesce(F.sum(F.size("_spans")), F.lit(0))).first()[0] <= BROADCAST_ROWS:
        hits = F.broadcast(hits)
    else:
        addressed = addressed.withColumn("_salt", F.monotonically_increasing_id() % SALTS)
        hits = hits.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
        on.append("_salt")
    kept = [F.col(f"`{c}`") for c in docs.columns if c != into]
    return (
        addressed.join(hits, on, "left")
        .select(*kept, F.coalesce("_spans", F.array().cast(SPANS)).alias(into))
    )


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans give one mark."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.when(span["start"] < state["at"], F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["out"].alias("out"))).otherwise(
            F.struct(span["end"].alias("at"), F.concat(state["out"], between, F.lit(mark)).alias("out"))
        )

    cut = F.aggregate(spans, start, step, lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, cut).otherwise(text)


def _listed(spans: Column) -> Column:
    kinds = F.array(*[F.lit(rule.kind) for rule in RULES])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rule"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def document_secrets(spark: SparkSession, tables_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document in ``documents``.

    Without a ``ledger`` the one of the shared work folder is used, so contents that an earlier
    run scanned there are not scanned again.

    The first three rules are the base; ``base_sha256`` covers their spans, ``spans``
    those of all rules.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scanned = scan_secrets(docs.select("doc_id", "text"), ledger or f"{checkpoint_root(spark)}/secret-ledger").select("doc_id", "secret_spans")
    spans = F.col("secret_spans")

    def count(number: int) -> Column:
        return F.size(F.filter(spans, lambda s: s["rule"] == number)).cast("long")

    base = F.filter(spans, lambda s: s["rule"] < 3)
    return scanned.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(spans).alias("spans"),
    )
