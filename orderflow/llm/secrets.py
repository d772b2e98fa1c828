"""Find credentials in texts, link their parts and cut them out, with Spark functions only.

Strong patterns are reported wherever they stand. Weak ones (client names, opaque 40-character
strings, service addresses) mean little alone. They are reported only where parts that
complete a credential lie close together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.frames import evaluate_once, free_name

#: Parts of one credential lie at most this many characters apart.
SCOPE = 400

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_ID = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CLIENT = r"""(?i:client_?id|user_?name|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@_.-]{4,}"""
OPAQUE = r"(?<![A-Za-z0-9+/=])(?=[a-z+/]*[A-Z0-9])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
ENDPOINT = r"(?:https?|postgres|mysql|redis|amqp|s3)://[A-Za-z0-9.-]+(?::[0-9]+)?"
#: Kinds in the order of their report; the first three are strong.
KINDS = ("assign", "access", "hex", "client", "opaque", "endpoint")

#: Long arrays are folded in blocks of this size, since every step of a fold copies what it has gathered.
BLOCK = 256

_SPANS = "array<struct<start: bigint, rank: int, end: bigint>>"


def _blocks(items: Column) -> Column:
    """Cut an array into arrays of at most `BLOCK` items; an empty one gives one empty block."""
    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(items) - 1, F.lit(0)), F.lit(BLOCK)),
                       lambda at: F.slice(items, at + 1, BLOCK))


def _spans(text: Column, kind: str, pattern: str, hint: Column, valid=None) -> Column:
    """Places of all matches, found from the lengths of the matches and of the text between them."""
    steps = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
                         F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("size"),
                         (valid if valid is not None else F.array().cast("array<boolean>")).alias("valid"))
    empty = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(_SPANS).alias("found"))

    def step(done: Column, now: Column) -> Column:
        start = done["at"] + now["gap"]
        end = start + F.coalesce(now["size"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"))
        report = now["size"].isNotNull() & F.coalesce(now["valid"], F.lit(True))
        return F.struct(end.alias("at"), F.when(report, F.concat(done["found"], F.array(span)))
                        .otherwise(done["found"]).alias("found"))

    def join(done: Column, block: Column) -> Column:
        moved = F.transform(block["found"], lambda s: F.struct(
            (s["start"] + done["at"]).alias("start"), s["rank"].alias("rank"), (s["end"] + done["at"]).alias("end")))
        return F.struct((done["at"] + block["at"]).alias("at"), F.concat(done["found"], F.array(moved)).alias("found"))

    # `valid` and the matches come from the same pattern, so each block holds whole steps.
    blocks = F.transform(F.transform(F.array(steps), _blocks)[0], lambda block: F.aggregate(block, empty, step))
    none = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{_SPANS}>").alias("found"))
    return F.when(hint, F.aggregate(blocks, none, join, lambda done: F.flatten(done["found"]))).otherwise(F.array().cast(_SPANS))


def _near(*kinds: Column):
    """Whether a span of any of the kinds lies within the scope of a span.

    Spans of one kind are in order and don't overlap. So a binary search finds the first that
    doesn't end too early, and only that one needs a look at its start.
    """
    def any_near(span: Column, others: Column) -> Column:
        def halve(range_: Column, _: Column) -> Column:
            low, high = range_["low"], range_["high"]
            middle = F.floor((low + high) / 2).cast("int")
            early = (low < high) & (F.get(others, middle)["end"] + SCOPE < span["start"])
            return F.struct(F.when(early, middle + 1).otherwise(low).alias("low"), F.when(early, high).otherwise(middle).alias("high"))

        steps = F.sequence(F.lit(1), F.length(F.bin(F.size(others))))
        first = F.aggregate(steps, F.struct(F.lit(0).alias("low"), F.size(others).alias("high")), halve,
                            lambda range_: F.get(others, range_["low"]))
        return F.coalesce(first["start"] <= span["end"] + SCOPE, F.lit(False))

    def near(span: Column) -> Column:
        found = F.lit(False)
        for others in kinds:
            found = found | any_near(span, others)
        return found

    return near


def find_secrets(docs: DataFrame, *, text: str = "text", into: str = "secrets") -> DataFrame:
    """Add an array of spans (`start`, `rank`, `end`, `kind`) in order; places count code points, end exclusive.

    Strong kinds: assigned values of six characters or more, access ids and long lower-case
    hexadecimal strings. A weak secret is reported with an identifier in its scope, a weak
    identifier with a secret, and an endpoint with both. Null and empty texts have no
    spans. An input column with the result's name is replaced.
    """
    body = free_name(docs, "body")
    names = {kind: free_name(docs, f"found_{kind}") for kind in KINDS}
    docs = evaluate_once(docs, **{body: F.coalesce(F.col(f"`{text}`"), F.lit(""))})
    t = F.col(body)
    long_enough = F.transform(F.regexp_extract_all(t, F.lit(ASSIGNMENT), F.lit(2)), lambda value: F.length(value) >= 6)
    docs = evaluate_once(docs, **{
        names["assign"]: _spans(t, "assign", ASSIGNMENT, t.rlike(r"""(?i)(?:passw(?:or)?d|secret|token|api_?key)["']?\x20*[:=]"""),
                                long_enough),
        names["access"]: _spans(t, "access", ACCESS_ID, t.contains("AKIA")),
        names["hex"]: _spans(t, "hex", HEX, t.rlike(HEX)),
        names["client"]: _spans(t, "client", CLIENT, t.rlike(r"(?i)(?:client_?id|user_?name|account)[\"']?\x20*[:=]")),
        names["opaque"]: _spans(t, "opaque", OPAQUE, t.rlike(r"[A-Za-z0-9+/]{40}")),
        names["endpoint"]: _spans(t, "endpoint", ENDPOINT, t.contains("://"))})
    assign, access, hexes, client, opaque, endpoint = (F.col(names[kind]) for kind in KINDS)
    near_id, near_key = _near(access, client), _near(assign, hexes, opaque)
    weak = F.concat(F.filter(client, near_key), F.filter(opaque, near_id),
                    F.filter(endpoint, lambda e: near_id(e) & near_key(e)))
    spans = F.transform(F.array_sort(F.concat(assign, access, hexes, weak)),
                        lambda s: s.withField("kind", F.element_at(F.array(*map(F.lit, KINDS)), s["rank"] + 1)))
    return evaluate_once(docs, **{into: spans}).drop(body, *names.values())


def redact_secrets(docs: DataFrame, *, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace all reported spans of a text by a mark; overlapping spans get one. Other columns stay."""
    found = free_name(docs, "secrets")
    spans, body = F.col(found), F.col(f"`{text}`")
    part = lambda whole, start, end: F.substring(whole, (start + 1).cast("int"), (end - start).cast("int"))

    def cut_block(done: Column, block: Column) -> Column:
        # Only the stretch of text that a block of spans covers is searched for each of its spans.
        end = F.greatest(done["at"], F.array_max(F.transform(block, lambda s: s["end"])))

        def cut(now: Column, span: Column, stretch: Column) -> Column:
            before = part(stretch, now["at"] - done["at"], span["start"] - done["at"])
            return F.struct(F.greatest(now["at"], span["end"]).alias("at"), F.when(span["start"] < now["at"], now["out"])
                            .otherwise(F.concat(now["out"], before, F.lit(mark))).alias("out"))

        return F.transform(F.array(part(body, done["at"], end)), lambda stretch: F.aggregate(
            block, F.struct(done["at"].alias("at"), F.lit("").alias("out")), lambda now, span: cut(now, span, stretch),
            lambda now: F.struct(now["at"].alias("at"), F.concat(done["out"], F.array(now["out"])).alias("out"))))[0]

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("out"))
    clean = F.aggregate(_blocks(spans), start, cut_block, lambda done: F.concat(
        F.array_join(done["out"], ""), part(body, done["at"], F.length(body))))
    order = docs.columns
    return (find_secrets(docs, text=text, into=found)
            .withColumn(text, F.when(F.size(spans) > 0, clean).otherwise(body)).select(*(F.col(f"`{c}`") for c in order)))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of credentials in every document."""
    docs = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")).drop("text")
    found = F.col("secrets")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")
    return docs.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
                       F.sha2(listed(F.filter(found, lambda s: s["rank"] < 3)).cast("binary"), 256).alias("base_sha256"),
                       listed(found).alias("spans"))
