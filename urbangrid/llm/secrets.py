"""Secret scans with credentials linked from their parts.

Three kinds of span are secrets by their form alone: values assigned to names such as
``password``, access keys and long hexadecimal runs. Other parts of a credential are
weak: a login name, a random-looking word or an address may be anything. They are
reported only together. Every identifier opens a scope of nearby text; an interval join
finds the secrets and endpoints that begin inside it, and a scope without a secret
reports nothing. The parts must be separate: characters of the identifier or of an address
are no secret.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbangrid.operators.layout import materialize
from urbangrid.session import checkpoint_root

#: Spans that count on their own: pattern, and the group and its least length.
BASE = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
               r"([A-Za-z0-9+/_.=-]+)", 2, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
#: Parts that count only together, in the same form.
WEAK = {
    "identifier": (r"""(?i)\b(?:access_?key_?id|client_?id|account_?id|user_?name|login|user)"""
                   r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._+-]+)""", 1, 4),
    "key": (r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}", 0, 20),
    "endpoint": (r"""\b(?:https?|wss?|ftp|jdbc:[a-z]+|postgres|mysql|redis)://[^\s"'<>]+""", 0, 10),
}
#: A random-looking word mixes digits, capitals and small letters.
RANDOM_WORD = r"(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])"
KINDS = (*BASE, *WEAK)
IDENTIFIERS, SECRETS = ("access", "identifier"), ("assign", "hex", "key")


def secret_spans(docs: DataFrame, reach: int = 200) -> DataFrame:
    """``doc_id, row, kind, start, end`` of every secret; positions count characters.

    Spans of one kind don't overlap; those of different kinds may. A scope reaches
    ``reach`` characters to each side of its identifier.
    """
    return _report(_parts(docs), reach)


def secret_report(docs: DataFrame, reach: int = 200) -> DataFrame:
    """One row for each row of ``docs``.

    ``n_assign``, ``n_access`` and ``n_hex`` count the spans that stand on their own.
    ``base_sha256`` is the digest of their list, and ``spans`` lists all spans, as
    ``kind:start:end`` by start and kind, joined by commas. Null and empty texts have
    none. Repeated rows are each reported; other columns are ignored.
    """
    parts = _parts(docs)
    spans = _report(parts, reach).groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
        "start", F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("order"),
        "kind", "end"))).alias("found"))
    found = F.coalesce("found", F.array().cast(spans.schema["found"].dataType))
    rows = parts.select("row", "doc_id").join(spans, "row", "left").withColumn("found", found)
    base = F.filter("found", lambda x: x.kind.isin(*BASE))
    return rows.select(
        "doc_id",
        *[F.size(F.filter(F.col("found.kind"), F.lit(kind).__eq__)).cast("long").alias(f"n_{kind}")
          for kind in BASE],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")


def _parts(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``, the matches of each kind with the length of text before them.

    The rows are numbered and stored once, so a lost executor cannot change the numbers.
    """
    checkpoint_root(docs.sparkSession)
    text = F.col("text")
    found = [_matches(text, *rule, RANDOM_WORD if kind == "key" else None).alias(kind)
             for kind, rule in (BASE | WEAK).items()]
    texts = docs.select("doc_id", F.col("text").cast("string"))
    return materialize(texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", *found))


def _matches(text: Column, pattern: str, group: int, least: int, also: str | None) -> Column:
    rule = F.lit(pattern)
    value = F.regexp_extract_all(text, rule, F.lit(group))
    zipped = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                          F.regexp_extract_all(text, rule, F.lit(0)).alias("whole"),
                          value.alias("value"))
    valid = lambda x: (F.length(x.value) >= least) & (x.value.rlike(also) if also else F.lit(True))
    return F.when(text.rlike(pattern), F.transform(zipped, lambda x: F.struct(
        F.length(x.gap).alias("gap"), F.length(x.whole).alias("length"), valid(x).alias("valid"))))


def _report(parts: DataFrame, reach: int) -> DataFrame:
    before = "partition by row, kind order by place"
    spans = materialize(parts.select("row", "doc_id", F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("matches")) for kind in KINDS]))
        .alias("x")).select("row", "doc_id", "x.kind", F.posexplode("x.matches").alias(
            "place", "match")).select(
        "row", "doc_id", "kind", "match.valid", "match.length",
        F.expr(f"sum(match.gap) over ({before}) + sum(coalesce(match.length, 0)) over ({before})"
               " - coalesce(match.length, 0)").alias("start")).where("valid").select(
        "row", "doc_id", "kind", "start", (F.col("start") + F.col("length")).alias("end")))
    base = spans.where(F.col("kind").isin(*BASE))
    scopes = spans.where(F.col("kind").isin(*IDENTIFIERS)).select(
        "row", F.struct("kind", "start", "end").alias("identifier"),
        (F.col("start") - reach).alias("low"), (F.col("end") + reach).alias("high"))
    addresses = spans.where("kind = 'endpoint'")
    secrets = spans.where(F.col("kind").isin(*SECRETS))
    addressed = _inside(addresses.select("row", F.col("start").alias("low"), F.col("end").alias("high")),
                        secrets, reach).select("row", "kind", "start").distinct()
    apart = "start >= identifier.end or end <= identifier.start"
    linked = _inside(scopes, secrets.join(addressed, ["row", "kind", "start"], "left_anti").select(
        *spans.columns), reach).where(apart)
    complete = scopes.join(linked.select("row", "identifier").distinct(),
                           ["row", "identifier"], "left_semi")
    ends = _inside(complete, addresses, reach).where(apart)
    weak = linked.union(ends).select("row", "doc_id", "kind", "start", "end").union(
        linked.select("row", "doc_id", "identifier.*")).where(F.col("kind").isin(*WEAK))
    return base.union(weak.distinct())


def _inside(scopes: DataFrame, spans: DataFrame, width: int) -> DataFrame:
    """Interval join: the spans that begin inside each scope, matched by stretch of text."""
    cell = lambda place: F.floor(place / width)
    cut = scopes.withColumn("cell", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high")))))
    return cut.join(spans.withColumn("cell", cell(F.col("start"))), ["row", "cell"]).where(
        "start >= low and start < high")
