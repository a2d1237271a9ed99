"""Personal data and the terms that give it away, by Spark expressions only.

Patterns find e-mail addresses, IP addresses, card and phone numbers. Each value
is a protected entity, and so is every group of them: those of one kind, and the
addresses at one mail domain, so that values which occur only once count too. The corpus
tells how strongly a word anywhere in the same text reveals an entity: the
pointwise mutual information of word and entity, as a share of the entity's own
information. A word above the first threshold is generalised (kind ``term``), one
above the second is removed (kind ``name``), wherever it stands in any text.

Defined results for odd input: null and empty texts have no spans; repeated texts
are one piece of evidence; rows keep their number. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pawhouse.llm.scratch import EARLY_FILTER, Scratch, settings
from pawhouse.session import scratch_path

#: Kind: (what a text must contain to be searched, pattern). The patterns never try a failed run of characters again
#: from its middle, so their time grows with the length of a text only.
PATTERNS = {
    "email": ("@", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": (r"[0-9][ -]?[0-9]", r"[0-9](?:[ -]?[0-9])++"),
    "phone": (r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]"),
}
KINDS = [*PATTERNS, "term", "name"]
REPLACEMENTS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "term": "[TERM]", "name": ""}

#: Different texts in which a word must stand with an entity to be judged.
MIN_TEXTS = 3
GENERALISE, REMOVE = 0.7, 0.9
_TERM = r"\p{L}{3,}+"


def matches(text: Column, pattern: Column | str) -> Column:
    """Every match of a pattern as (start, stop, value), in code points: what lies between matches gives the places."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))
    start = F.struct(F.lit(0).alias("upto"), F.array().cast("array<struct<start:int,stop:int,value:string>>").alias("found"))

    def add(state: Column, pair: Column) -> Column:
        at = state.upto + F.length(pair["0"])
        stop = at + F.length(pair["1"])
        return F.struct(stop.alias("upto"), F.concat(state.found, F.array(
            F.struct(at.alias("start"), stop.alias("stop"), pair["1"].alias("value")))).alias("found"))

    pairs = F.zip_with(found, F.slice(between, F.lit(1), F.array_size(found)), lambda f, b: F.struct(b.alias("0"), f.alias("1")))
    return F.aggregate(pairs, start, add, lambda s: s.found)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def add(total: Column, k: Column) -> Column:
        d = F.substr(digits, F.length(digits) - k, F.lit(1)).cast("int") * (1 + k % 2)
        return total + d - F.when(d > 9, 9).otherwise(0)
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
        return F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    if kind == "card":
        return F.when(F.length(_digits(value)).between(14, 19), _luhn(_digits(value))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _base_spans(text: Column) -> Column:
    """All valid matches of all kinds as (start, kind number, stop, value), sorted."""
    def of_kind(order: int, kind: str, sign: str, pattern: str) -> Column:
        valid = F.filter(matches(text, pattern), lambda m: _valid(kind, m.value))
        spans = F.transform(valid, lambda m: F.struct(
            m.start.alias("start"), F.lit(order).alias("kind"), m.stop.alias("stop"), m.value.alias("value")))
        return F.when(text.rlike(sign), spans).otherwise(F.array().cast("array<struct<start:int,kind:int,stop:int,value:string>>"))

    return F.sort_array(F.concat(*(of_kind(order, kind, *how) for order, (kind, how) in enumerate(PATTERNS.items()))))


def _entities(spans: Column) -> Column:
    """Hashes of the values, the kinds and the mail domains among base spans."""
    of_span = F.transform(spans, lambda s: F.array(
        F.xxhash64(s.kind), F.xxhash64(s.kind, F.lower(s.value)),
        F.when(s.kind == KINDS.index("email"), F.xxhash64(F.lower(F.substring_index(s.value, "@", -1))))))
    return F.array_distinct(F.array_compact(F.flatten(of_span)))


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_TERM), F.lit(0)))


def company(found: DataFrame) -> DataFrame:
    """The words that stand in a text with an entity, outside all base spans: (entity, term, text_key), each once.

    ``found`` has (text_key, text, spans, entities), each text once.
    """
    outside = redact(F.col("text"), F.transform("spans", lambda s: F.struct(s.start.alias("start"), F.lit(len(KINDS)).alias("kind"), s.stop.alias("stop"))))
    words = found.select("text_key", "entities", _words(outside).alias("words"))
    return words.select("text_key", "words", F.explode("entities").alias("entity")).select("text_key", "entity", F.explode("words").alias("term"))


def disclosing_terms(spark: SparkSession, texts: DataFrame, found: DataFrame, generalise: float = GENERALISE, remove: float = REMOVE) -> DataFrame:
    """The words (term, kind) whose disclosure of some entity, from 0 or less to 1, exceeds a threshold.

    ``texts`` (text_key, text) is the corpus, ``found`` (text_key, text, spans) its texts with entities, each text
    once. So many words are judged that some stand with an entity by chance: a word's evidence in nats must exceed
    what it takes to pick it from all judged pairs.
    """
    path = scratch_path(spark, "terms-with-entities")
    # Most values stand in fewer texts; pairing them with words would only make rows to drop.
    held = found.select("text_key", F.explode(_entities(F.col("spans"))).alias("entity"))
    entities = Scratch(spark, "entities").write(held.groupBy("entity").agg(F.count("*").alias("n_entity")).where(F.col("n_entity") >= MIN_TEXTS))
    judgeable = held.join(entities, "entity").groupBy("text_key").agg(F.collect_list("entity").alias("entities"))
    company(found.join(judgeable.hint("shuffle_hash"), "text_key")).groupBy("entity", "term").agg(F.count("*").alias("n_both")).where(F.col("n_both") >= MIN_TEXTS).write.parquet(path)
    together = spark.read.parquet(path)
    terms = texts.select(F.explode(_words(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    total, judged = float(max(texts.count(), 1)), float(max(together.count(), 1))
    known = F.log(F.least(F.col("n_both") / F.col("n_term"), F.lit(1.0)))
    own = F.log((total + 1) / F.col("n_entity"))
    return (together.join(entities, "entity").join(terms, "term").withColumn("disclosure", 1 + known / own)
            .where((F.col("disclosure") >= generalise) & (F.col("n_both") * (known + own) > F.log(F.lit(judged))))
            .groupBy("term").agg(F.when(F.max("disclosure") >= remove, KINDS.index("name")).otherwise(KINDS.index("term")).alias("kind")))


def _each_text_once(spark: SparkSession, keyed: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``keyed`` (text_key, text) without copies; only texts that have copies are moved."""
    repeated_at = scratch_path(spark, "repeated-texts")
    keys.groupBy("text_key").count().where("count > 1").select("text_key").write.parquet(repeated_at)
    repeated = spark.read.parquet(repeated_at)
    copies = keyed.join(repeated, "text_key", "left_semi").dropDuplicates(["text_key"])
    return keyed.join(repeated, "text_key", "left_anti").unionByName(copies)


def find_personal_data(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Spans of every row of ``docs`` (doc_id, text): doc_id, text_key, base, spans.

    ``base`` are the pattern matches, ``spans`` these and the disclosing terms, as
    arrays of (start, kind, stop) with kind counting in ``KINDS``. ``text_key`` is a hash of
    the text, by which the spans can be joined to it.
    """
    # Shuffle files of each step go when it ends.
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    base_at, told_at = scratch_path(spark, "personal-data"), scratch_path(spark, "disclosing-terms")
    keyed = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    keyed.select("doc_id", "text_key", _base_spans(F.col("text")).alias("spans"), F.when(F.col("text").rlike("[@0-9]"), F.col("text")).alias("text")) \
        .withColumn("text", F.when(F.size("spans") > 0, F.col("text"))).write.parquet(base_at)
    base = spark.read.parquet(base_at)
    once = _each_text_once(spark, keyed.select("text_key", "text"), base.select("text_key"))
    # Written, so that the joins below know how small it is.
    disclosing_terms(spark, once, base.where("text is not null").dropDuplicates(["text_key"]).select("text_key", "text", "spans")).write.parquet(told_at)
    told = spark.read.parquet(told_at)

    hits_at = scratch_path(spark, "texts-with-disclosing-terms")
    (once.select("text_key", F.explode(_words(F.col("text"))).alias("term")).join(told, "term")
     .groupBy("text_key").agg(F.map_from_entries(F.collect_list(F.struct("term", "kind"))).alias("kinds")).write.parquet(hits_at))
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(F.map_keys("kinds"), "|"), F.lit(r")(?!\p{L})"))
    # The filter is true for all; with one on the side of the terms, Spark drops most texts without them before they are dealt out.
    # Hashed on that side, so that texts are never sorted, at any size.
    hits = spark.read.parquet(hits_at).where(F.size("kinds") > 0).hint("shuffle_hash")
    places = once.join(hits, "text_key").withColumn("found", matches(F.col("text"), pattern))
    with settings(spark, EARLY_FILTER):
        more = Scratch(spark, "places-of-disclosing-terms").write(places.select("text_key", F.transform("found", lambda m: F.struct(
            m.start.alias("start"), F.try_element_at("kinds", F.lower(m.value)).alias("kind"), m.stop.alias("stop"))).alias("more")))
    plain = F.transform("spans", lambda s: F.struct(s.start.alias("start"), s.kind.alias("kind"), s.stop.alias("stop")))
    # Words inside a pattern's match are covered by it.
    apart = F.filter("more", lambda m: m.kind.isNotNull() & ~F.exists("base", lambda b: (m.start < b.stop) & (b.start < m.stop)))
    return (base.select("doc_id", "text_key", plain.alias("base")).join(more, "text_key", "left")
            .select("doc_id", "text_key", "base", F.when(F.col("more").isNull(), F.col("base")).otherwise(F.sort_array(F.concat("base", apart))).alias("spans")))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by the general word for its kind, by nothing, or by a space if it has no known kind."""
    words = F.array(*(F.lit(REPLACEMENTS[k]) for k in KINDS))

    def add(state: Column, s: Column) -> Column:
        kept = F.substr(text, state.upto + 1, F.greatest(s.start - state.upto, F.lit(0)))
        word = F.when(s.start >= state.upto, F.coalesce(F.get(words, s.kind), F.lit(" "))).otherwise("")
        return F.struct(F.greatest(state.upto, s.stop).alias("upto"), F.concat(state.done, F.array(kept, word)).alias("done"))

    start = F.struct(F.lit(0).alias("upto"), F.array().cast("array<string>").alias("done"))
    return F.aggregate(spans, start, add, lambda s: F.concat(F.array_join(s.done, ""), F.substr(text, s.upto + 1)))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:stop, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.stop)), ",")
