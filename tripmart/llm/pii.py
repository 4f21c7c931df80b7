"""Find and mask personal data, also in forms that no fixed pattern describes.

Four patterns find e-mail addresses, network addresses, card numbers and phone
numbers.  These seeds show which words introduce an identifier.  Spark scores the
graph between such contexts and the values found in them: a context is trusted as
far as its values are, against how often it stands before ordinary words, and a
value as far as its contexts are.  After a few rounds, trusted contexts reveal
identifiers that no pattern has matched.

Everything is built from DataFrame functions and runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.session import new_output_dir

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "context")

# Possessive quantifiers and a fixed left edge keep each pattern linear in the text.
_LOCAL = r"[A-Za-z0-9._%+-]"
_PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
#: What may be an identifier when its context says so: a long number, or an address spelt with "(at)".
_SPELT = r"(?<![A-Za-z0-9@._%+-])[A-Za-z0-9._%+-]++ ?+[\[(]at[\])] ?+[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_CANDIDATE = rf"(?<![A-Za-z0-9@._%+-])[A-Z]{{0,3}}+[0-9](?:[ ()./-]{{0,2}}+[0-9]){{6,}}+(?![A-Za-z0-9])|{_SPELT}"

#: What ends a context: words before an identifier do not introduce what follows it.
_IDENTIFIER = rf"{_PATTERNS['email']}|{_PATTERNS['ip']}|{_CANDIDATE}"
_MARK = "\u0001"

ROUNDS = 3
MIN_CONFIDENCE = 0.8
MIN_SUPPORT = 5
_CONTEXT_CHARS = 120


def _spans(text: Column, pattern: str) -> Column:
    """All matches as (start, end, value), from the lengths of the matches and of the text between them."""
    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def place(done: Column, part: Column) -> Column:
        start = done["at"] + part["gap"]
        end = start + F.length(part["value"])
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(F.coalesce(end, start).alias("at"),
                        F.when(part["value"].isNull(), done["spans"]).otherwise(F.concat(done["spans"], F.array(span))).alias("spans"))

    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), place, lambda done: done["spans"])


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _seeds_of(text: Column, kind: str) -> Column:
    place = lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
                               F.lit(kind).alias("kind"), s["end"].alias("end"), s["value"].alias("value"))
    return F.transform(F.filter(_spans(text, _PATTERNS[kind]), lambda s: _valid(kind, s["value"])), place)


def seed_spans(text: Column) -> Column:
    """Personal data found by its own form: an array of (start, place of the kind, kind, end, value)."""
    needs = {"email": text.contains("@"), "ip": text.rlike(r"\.[0-9]"), "card": text.rlike("[0-9][ -]?[0-9]"),
             "phone": text.contains("+")}
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,value:string>>")
    return F.array_sort(F.concat(*(F.when(needs[k], _seeds_of(text, k)).otherwise(none) for k in _PATTERNS)))


def _context_words(text: Column) -> Column:
    """The words that contexts consist of, in lower case, and a mark for each identifier.

    Words are letters only; short numbers between them count as nothing.
    """
    plain = F.lower(F.regexp_replace(text, _IDENTIFIER, f" {_MARK} "))
    return F.filter(F.split(plain, rf"[^\p{{L}}{_MARK}]+"), lambda word: word != "")


def _with_contexts(text: Column, spans: Column) -> Column:
    """Add to each span the two words before it, if no other identifier comes between."""

    def described(span: Column) -> Column:
        size = F.least(span["start"], F.lit(_CONTEXT_CHARS))
        words = _context_words(F.substring(text, span["start"] - size + 1, size))
        words = F.when(F.size(words) >= 2, F.array_join(F.slice(words, -2, 2), " "))
        return span.withField("context", F.when(~words.contains(_MARK), words))

    return F.transform(spans, described)


def _before_words(texts: DataFrame, contexts: DataFrame) -> DataFrame:
    """How often each of the contexts stands before an ordinary word, over all texts.

    Word pairs are counted before they meet the contexts, under a 64-bit hash.
    """
    words = texts.filter("text is not null").select(_context_words(F.col("text")).alias("a"))
    words = words.select("a", F.slice("a", 2, F.size("a")).alias("b"), F.slice("a", 3, F.size("a")).alias("c"))
    follows = words.select(F.inline(F.arrays_zip("a", "b", "c"))).filter(
        F.col("c").isNotNull() & ~F.lit(_MARK).isin(F.col("a"), F.col("b"), F.col("c")))
    counted = follows.groupBy(F.xxhash64(F.concat_ws(" ", "a", "b")).alias("pair")).agg(F.count("*").alias("ordinary"))
    return contexts.join(counted, F.xxhash64("context") == F.col("pair")).select("context", "ordinary")


def _contexts(found: DataFrame, texts: DataFrame, rounds: int, min_support: int) -> DataFrame:
    """Every context with how sure an identifier follows it, from the graph of contexts and values."""
    edges = (found.filter("span.context is not null")
             .groupBy(F.col("span.context").alias("context"), F.lower("span.value").alias("value"))
             .agg(F.max(F.when(F.col("span.kind") != "context", 1.0).otherwise(0.0)).alias("seed")))
    # Others never have enough support. Stored, so that Spark knows their size and the count.
    spark = texts.sparkSession
    supported, counted = new_output_dir(spark, "contexts"), new_output_dir(spark, "ordinary")
    edges.groupBy("context").count().filter(F.col("count") >= min_support).select("context").write.parquet(supported)
    _before_words(texts, spark.read.parquet(supported)).write.parquet(counted)
    ordinary = spark.read.parquet(counted)
    values = edges.groupBy("value").agg(F.max("seed").alias("trust"))
    for turn in range(rounds):
        contexts = (edges.join(values, "value").groupBy("context")
                    .agg(F.sum("trust").alias("good"), F.count("*").alias("support"))
                    .join(ordinary, "context", "left")
                    .select("context", F.when(F.col("good") >= min_support, F.col("good") / (
                        F.col("support") + F.coalesce("ordinary", F.lit(0)))).otherwise(0.0).alias("confidence")))
        if turn < rounds - 1:
            values = (edges.join(contexts, "context").groupBy("value")
                      .agg(F.greatest(F.max("seed"), F.max("confidence")).alias("trust")))
    return contexts


def find_personal_data(documents: DataFrame, rounds: int = ROUNDS, min_confidence: float = MIN_CONFIDENCE,
                       min_support: int = MIN_SUPPORT) -> DataFrame:
    """Personal data in each document: ``doc_id``, ``text_key`` and ``spans`` of (start, kind, end).

    Positions count characters, ends exclusive; spans are ordered by start and
    kind.  ``context`` spans are identifiers without a known form whose context
    introduced at least ``min_support`` different known ones and is followed by an
    identifier with at least ``min_confidence``.  A null or empty text has no
    spans.  Rows with the same id and text get the same spans; ``text_key`` tells
    rows with the same id but other texts apart.
    """
    text = F.coalesce("text", F.lit(""))
    # Read the texts once; the rounds work on what was found in them.
    path = new_output_dir(documents.sparkSession, "personal-data")
    seeds = documents.select("doc_id", F.xxhash64("text").alias("text_key"), text.alias("text")).withColumn(
        "seeds", seed_spans(F.col("text")))
    free = F.filter(_spans(F.col("text"), _CANDIDATE), lambda s: ~F.exists(
        "seeds", lambda t: (t["start"] < s["end"]) & (s["start"] < t["end"])))
    free = F.transform(free, lambda s: F.struct(
        s["start"].alias("start"), F.lit(KINDS.index("context")).alias("rank"), F.lit("context").alias("kind"),
        s["end"].alias("end"), s["value"].alias("value")))
    free = F.when(F.col("text").rlike(r"[0-9][ ()./-]{0,2}[0-9]|[\[(]at[\])]"), free)
    seeds.select("doc_id", "text_key", _with_contexts(F.col("text"), F.coalesce(F.concat("seeds", free), "seeds")).alias(
        "spans")).write.parquet(path)
    read = documents.sparkSession.read.parquet(path)

    found = read.select("doc_id", "text_key", F.explode("spans").alias("span"))
    trusted = _contexts(found, documents, rounds, min_support).filter(F.col("confidence") >= min_confidence)
    revealed = (found.filter("span.kind = 'context'").withColumn("context", F.col("span.context"))
                .join(trusted, "context", "left_semi")
                .groupBy(F.col("doc_id").alias("of"), F.col("text_key").alias("of_key"))
                .agg(F.collect_set("span.start").alias("revealed")))
    joined = read.join(revealed, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_key") == F.col("of_key")), "left")
    kept = F.filter("spans", lambda s: (s["kind"] != "context") | F.coalesce(
        F.array_contains("revealed", s["start"]), F.lit(False)))
    kept = F.transform(F.array_sort(F.transform(kept, lambda s: F.struct(s["start"], s["rank"], s["kind"], s["end"]))),
                       lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return joined.select("doc_id", "text_key", kept.alias("spans"))


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; of overlapping spans the first counts."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(done: Column, span: Column) -> Column:
        between = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.when(span["start"] < done["at"], F.struct(
            F.greatest(done["at"], span["end"]).alias("at"), done["parts"].alias("parts"))).otherwise(F.struct(
                span["end"].alias("at"),
                F.concat(done["parts"], F.array(between, F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))).alias("parts")))

    def close(done: Column) -> Column:
        return F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, cut, close)).otherwise(text)


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The documents, with all their columns, in whose ``text`` personal data is masked."""
    found = (find_personal_data(documents).filter(F.size("spans") > 0)
             .select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"), F.col("spans").alias("_spans"))
             .dropDuplicates(["_doc", "_key"]))
    same = documents["doc_id"].eqNullSafe(found["_doc"]) & (F.xxhash64(documents["text"]) == found["_key"])
    columns = [masked(documents["text"], found["_spans"]).alias("text") if c == "text" else documents[c]
               for c in documents.columns]
    return documents.join(found, same, "left").select(*columns)
