"""Secret scans with an incremental blob ledger.

Every version of a text is addressed by its content.  A ledger records which
blobs each version of each rule has scanned and what it found, so a run scans
only pairs of blob and rule version that no earlier run has seen, and findings
are joined back to every row that holds the blob.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.words import text_or_empty
from tallyline.sources.staging import stage


@dataclass(frozen=True)
class Rule:
    """A pattern whose group ``secret`` must have ``least`` characters to count.

    Raise ``version`` whenever pattern or limit change: all blobs are then
    scanned again for this rule alone.
    """

    kind: str
    pattern: str
    least: int
    secret: int = 0
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", least=6, secret=2),
    Rule("access", "AKIA[A-Z0-9]+", least=20),
    Rule("hex", "[0-9a-f]{24,}", least=24),
)

SPANS = "array<struct<start:int,end:int>>"


def find_spans(text: Column, rule: Rule) -> Column:
    """Start and end (exclusive) in characters of each match whose secret is long enough.

    The pieces between matches and the matches themselves alternate in the
    text, so running lengths of both give the positions.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    secrets = matches if rule.secret == 0 else F.regexp_extract_all(
        text, pattern, F.lit(rule.secret))
    steps = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(matches, F.length).alias("long"),
        F.transform(secrets, F.length).alias("secret"))
    walked = F.aggregate(
        steps, F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")),
        lambda done, step: F.struct(
            (done["at"] + step["gap"] + F.coalesce(step["long"], F.lit(0))).alias("at"),
            F.when(step["secret"] >= rule.least, F.concat(done["spans"], F.array(F.struct(
                (done["at"] + step["gap"]).alias("start"),
                (done["at"] + step["gap"] + step["long"]).alias("end")))))
            .otherwise(done["spans"]).alias("spans")))
    return F.when(text.rlike(rule.pattern), walked["spans"]).otherwise(F.array().cast(SPANS))


def read_ledger(spark: SparkSession, path: str) -> DataFrame | None:
    """The ledger at ``path``, or None if no run has written it yet."""
    try:
        return spark.read.schema(f"blob binary, rule string, spans {SPANS}").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def scan_unseen(docs: DataFrame, ledger_path: str, text_column: str = "text",
                rules: tuple[Rule, ...] = RULES) -> None:
    """Scan the pairs of blob and rule version that the ledger lacks and append them to it."""
    text = text_or_empty(text_column)
    blobs = (docs.select(F.unhex(F.sha2(text, 256)).alias("blob"), text.alias("body"))
             .groupBy("blob").agg(F.first("body").alias("body")))
    ledger = read_ledger(docs.sparkSession, ledger_path)
    names = [rule.name for rule in rules]
    if ledger is None:
        blobs = blobs.withColumn("done", F.array().cast("array<string>"))
    else:
        done = (ledger.where(F.col("rule").isin(names))
                .groupBy("blob").agg(F.collect_set("rule").alias("done")))
        blobs = (blobs.join(done, "blob", "left")
                 .withColumn("done", F.coalesce("done", F.array().cast("array<string>")))
                 .where(F.size("done") < len(rules)))
    scans = F.array(*[
        F.when(~F.array_contains("done", rule.name), F.struct(
            F.lit(rule.name).alias("rule"), find_spans(F.col("body"), rule).alias("spans")))
        for rule in rules])
    (blobs.select("blob", F.explode(scans).alias("scan")).where("scan is not null")
     .select("blob", "scan.rule", "scan.spans")
     .write.mode("append").parquet(ledger_path))


def find_secrets(docs: DataFrame, ledger_path: str, id_column: str = "doc_id",
                 text_column: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The id column of every row with ``findings``: kind, start and end of each secret.

    Findings are ordered by start, then by the order of ``rules``.  Rows with a
    NULL or empty text get an empty list, repeated rows each get theirs, and an
    empty table gives an empty result.  Other columns are ignored.
    """
    scan_unseen(docs, ledger_path, text_column, rules)
    ranks = F.create_map(*[F.lit(x) for k, rule in enumerate(rules) for x in (rule.name, k)])
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    found = (read_ledger(docs.sparkSession, ledger_path)
             .where(F.col("rule").isin([rule.name for rule in rules]) & (F.size("spans") > 0))
             .select("blob", "rule", F.explode("spans").alias("span")).distinct()
             .groupBy("blob")
             .agg(F.sort_array(F.collect_list(F.struct(
                 "span.start", ranks[F.col("rule")].alias("rank"), "span.end")))
                 .alias("findings")))
    paths = stage(docs.select(
        F.col(id_column), F.unhex(F.sha2(text_or_empty(text_column), 256)).alias("blob")), "paths")
    findings = F.transform("findings", lambda x: F.struct(
        F.element_at(kinds, x["rank"] + 1).alias("kind"), x["start"].alias("start"),
        x["end"].alias("end")))
    return (paths.join(stage(found, "findings"), "blob", "left")
            .select(id_column, F.coalesce(findings, F.array().cast(
                "array<struct<kind:string,start:int,end:int>>")).alias("findings")))
