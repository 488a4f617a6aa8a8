"""Find and remove personal data, with built-in expressions only.

Identifiers (e-mail and IP addresses, card and phone numbers) are found by
their form.  A text can also give a person away by other terms, such as a name
that stands beside the same address again and again.  How much a term reveals
about an identifier is estimated from the whole corpus:

    disclosure(term, identifier) = PMI(term, identifier) / information(identifier)
        = ln(n_both * n_texts / (n_term * n_identifier)) / ln(n_texts / n_identifier)

This is 1 if the term occurs with the identifier only, and 0 if both are
independent.  Terms above one threshold are generalised, and those above a
higher one are removed, wherever they occur.

Exact copies of a text count once.  A near copy counts as its share of a text:
one divided by the number of texts that share at least three of its eight
minimum hashes of five-word shingles.  So a group of near copies is about one
text in every number above, however large it is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.spans import with_spans
from shoplens.llm.storage import join_groups, stored
from shoplens.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
# Possessive quantifiers and the conditions on what stands before a match keep the search linear in the text;
# \G is where the last match ended.
PATTERNS = {
    "email": r"(?=[A-Za-z0-9._%+-])(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    # A whole run of digits with single separators, if it has 12 to 19 of them.
    "card": r"[0-9](?<![0-9][0-9])(?<![0-9][\x20-][0-9])(?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
WORD = r"[\p{L}\p{N}]+"
NOT_WORD = r"[^\p{L}\p{N}]+"

# Words on each side of an identifier that are looked at, and the bytes that hold them.
WINDOW, WINDOW_BYTES = 5, 120
# A text's minimum hashes, and how many of them near copies share: fewer with a chance below 0.5 % at a similarity of 0.75.
HASHES, SHARED, SHINGLE = 8, 3, 5
# A term must stand near an identifier in at least so many texts that aren't near copies of each other.
LEAST_TOGETHER = 3
GENERALISE, REMOVE = 0.9, 0.98
GENERAL_TERM = "[TERM]"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$")
    if kind == "card":
        return F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _valid_spans(kind: str) -> Column:
    return F.filter(kind, lambda s: _valid(kind, s["value"]))


def find_identifiers(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add an array column for each kind of identifier: ``email``, ``ip``, ``card`` and ``phone``.

    Within a kind matches are leftmost and don't overlap.  The text must not be null.
    """
    hints = {"email": F.contains(F.col(text), F.lit("@")), "phone": F.contains(F.col(text), F.lit("+"))}
    for kind in KINDS:
        docs = with_spans(docs, kind, text, PATTERNS[kind], hints.get(kind))
        docs = docs.withColumn(kind, _valid_spans(kind))
    return docs


def _words_near(text: Column, span: Column) -> Column:
    """The nearest whole words before and after a span, in lower case."""
    octets = text.cast("binary")
    start = F.greatest(span["first_byte"] - WINDOW_BYTES, F.lit(0))
    before = F.substring(octets, (start + 1).cast("int"), (span["first_byte"] - start).cast("int")).cast("string")
    after = F.substring(octets, (span["last_byte"] + 1).cast("int"), F.lit(WINDOW_BYTES)).cast("string")
    left = F.filter(F.split(F.lower(before), NOT_WORD), lambda w: w != "")
    right = F.filter(F.split(F.lower(after), NOT_WORD), lambda w: w != "")
    # The outermost word may be cut, so one more is needed than is used.
    return F.concat(F.reverse(F.slice(F.reverse(left), 1, WINDOW)), F.slice(right, 1, WINDOW))


def _identity(kind: str, value: Column) -> Column:
    plain = F.lower(value) if kind in ("email", "ip") else F.regexp_replace(value, "[^0-9]", "")
    return F.xxhash64(F.lit(kind), plain)


def _mentions(kind: str) -> Column:
    return F.transform(kind, lambda s: F.struct(_identity(kind, s["value"]).alias("identifier"),
                                                _words_near(F.col("text"), s).alias("words")))


def _minimum_hashes(docs: DataFrame) -> DataFrame:
    """Add ``hashes``: for each hash function the least value of the text's shingles.

    A text of fewer than five words is one shingle.
    """
    words = F.transform(F.filter(F.split(F.lower("text"), r"\s+"), lambda w: w != ""), lambda w: F.xxhash64(w))
    starts = F.sequence(F.lit(1), F.greatest(F.size("_words") - (SHINGLE - 1), F.lit(1)))
    docs = docs.withColumn("_words", words).withColumn(
        "_shingles", F.transform(starts, lambda at: F.xxhash64(F.slice("_words", at, F.lit(SHINGLE)))))

    def least(k: int) -> Column:
        return F.array_min(F.transform("_shingles", lambda s: F.xxhash64(s, F.lit(k))))

    return docs.withColumn("hashes", F.array(*map(least, range(HASHES)))).drop("_words", "_shingles")


def scan(docs: DataFrame) -> DataFrame:
    """Identifiers of each row with the words around them; the texts themselves aren't kept.

    ``text_key`` is equal for equal texts.  Other columns of ``docs`` but ``doc_id`` are left out.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = _minimum_hashes(find_identifiers(texts))
    return found.select("doc_id", F.xxhash64("text").alias("text_key"), *KINDS, "hashes",
                        F.concat(*map(_mentions, KINDS)).alias("mentions"))


def text_weights(scanned: DataFrame) -> tuple[DataFrame, float]:
    """``text_key`` and ``weight`` of the texts that have near copies, and the weight of all texts together."""
    texts = scanned.groupBy("text_key").agg(F.first("hashes").alias("hashes"))
    keys = stored(texts.select("text_key", F.explode("hashes").alias("key")), "text-hashes")
    shared = stored(keys.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
                    .withColumn("texts", F.col("size")), "shared-hashes")
    copied = (join_groups(keys, shared, "key").groupBy("text_key")
              .agg(F.get(F.sort_array(F.collect_list("texts"), False), F.lit(SHARED - 1)).alias("texts")))
    copied = stored(copied.filter("texts > 1").select("text_key", (1 / F.col("texts")).alias("weight")), "text-weights")
    less = copied.agg(F.sum(1 - F.col("weight"))).first()[0] or 0.0
    return copied, keys.count() / HASHES - less


def _weigh(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """The weight of the different texts for each combination of ``keys``."""
    return rows.groupBy("text_key", *keys).agg(F.first("weight").alias("weight")).groupBy(*keys).agg(F.sum("weight").alias(name))


def _disclosure(n_both: Column, n_term: Column, n_identifier: Column, n: float) -> Column:
    information = F.log(F.lit(n) / n_identifier)
    # Sums of weights differ in their last digits from run to run.
    return F.when(information > 0, F.round(F.log(n_both * F.lit(n) / (n_term * n_identifier)) / information, 9))


def revealing_terms(docs: DataFrame, scanned: DataFrame) -> DataFrame:
    """Terms of the corpus that disclose an identifier: ``term`` and ``disclosure``, its largest value.

    Exact and near copies of a text repeat the surroundings of an identifier,
    so each group of them counts about once.  Different texts with the same
    words around an identifier, such as a signature, count each.
    """
    weights, n = text_weights(scanned)

    def weighted(rows: DataFrame) -> DataFrame:
        return rows.join(weights, "text_key", "left").withColumn("weight", F.coalesce("weight", F.lit(1.0)))

    named = scanned.filter(F.size("mentions") > 0).select("text_key", F.explode("mentions").alias("m"))
    mentions = stored(weighted(named.select("text_key", "m.*").distinct()), "mentions")
    near = mentions.select("text_key", "weight", "identifier", F.explode("words").alias("term"))
    together = (_weigh(near, ["identifier", "term"], "n_both").filter(F.col("n_both") >= LEAST_TOGETHER - 1e-9)
                .join(_weigh(mentions, ["identifier"], "n_identifier"), "identifier"))
    together = stored(together, "terms-near-identifiers")
    # Texts that have a term near an identifier are some of those that have it, which bounds its disclosure from above.
    possible = (together.join(_weigh(near, ["term"], "n_near"), "term")
                .filter(_disclosure(F.col("n_both"), F.col("n_near"), F.col("n_identifier"), n) >= GENERALISE))
    possible = stored(possible.select("term").distinct(), "possible-terms")
    if possible.isEmpty():
        return possible.withColumn("disclosure", F.lit(1.0))

    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    words = texts.select(F.xxhash64("text").alias("text_key"), F.explode(F.array_distinct(F.split(F.lower("text"), NOT_WORD))).alias("term"))
    n_term = _weigh(weighted(words.join(possible, "term", "left_semi")), ["term"], "n_term")
    disclosure = _disclosure(F.col("n_both"), F.col("n_term"), F.col("n_identifier"), n)
    return together.join(n_term, "term").groupBy("term").agg(F.max(disclosure).alias("disclosure")).filter(F.col("disclosure") >= GENERALISE)


def term_spans(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Places of revealing terms, a row for each different text that has any: ``text_key`` and ``term``."""
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    words = texts.select("text_key", F.explode(F.array_distinct(F.split(F.lower("text"), NOT_WORD))).alias("term"))
    held = words.join(terms, "term").groupBy("text_key").agg(
        F.map_from_entries(F.collect_set(F.struct("term", "disclosure"))).alias("disclosures"))
    held = stored(held, "texts-with-terms")
    own = with_spans(texts.join(held, "text_key").dropDuplicates(["text_key"]), "words", "text", WORD)
    named = F.transform("words", lambda w: F.struct(
        w["start"].alias("start"), w["end"].alias("end"), w["first_byte"].alias("first_byte"), w["last_byte"].alias("last_byte"),
        F.element_at("disclosures", F.lower(w["value"])).alias("disclosure")))
    return own.select("text_key", F.filter(named, lambda w: w["disclosure"].isNotNull()).alias(TERM))


def find_private_data(docs: DataFrame) -> DataFrame:
    """All spans to protect in each row: ``doc_id``, ``text_key``, and an array for each kind, ``term`` included.

    A null text is empty and has no spans; repeated rows each get a row, also
    without an id.  Other columns are ignored.
    """
    scanned = stored(scan(docs), "identifiers")
    terms = stored(revealing_terms(docs, scanned), "revealing-terms")
    spans = stored(term_spans(docs, terms), "term-spans")
    none = F.array().cast(spans.schema[TERM].dataType)
    return (scanned.drop("mentions", "hashes").join(spans, "text_key", "left")
            .withColumn(TERM, F.coalesce(TERM, none)))


def _cuts(kind: str) -> Column:
    """Where the spans of a kind lie, and what replaces each."""
    def by(span: Column) -> Column:
        if kind != TERM:
            return F.lit(f"[{kind.upper()}]")
        return F.when(span["disclosure"] >= REMOVE, F.lit("")).otherwise(F.lit(GENERAL_TERM))

    return F.transform(kind, lambda s: F.struct(s["first_byte"].alias("first"), s["last_byte"].alias("last"), by(s).alias("by")))


def sanitise(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by its sanitised form in every row; all other columns stay as they are.

    Identifiers become ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``,
    revealing terms ``[TERM]`` or nothing.  A null text stays null.
    """
    found = find_private_data(docs)
    cuts = (found.filter(reduce(lambda a, b: a | b, [F.size(kind) > 0 for kind in (*KINDS, TERM)]))
            .groupBy("text_key").agg(F.first(F.array_sort(F.concat(*map(_cuts, (*KINDS, TERM))))).alias("_cuts")))
    cuts = stored(cuts.withColumnRenamed("text_key", "_text_key"), "cuts")
    octets = F.col("text").cast("binary")

    def piece(cut: Column, i: Column) -> Column:
        done = F.when(i > 0, F.get("_reach", i - 1)).otherwise(F.lit(0).cast("bigint"))
        between = F.substring(octets, (done + 1).cast("int"), F.greatest(cut["first"] - done, F.lit(0)).cast("int")).cast("string")
        return F.concat(between, F.when(cut["first"] >= done, cut["by"]).otherwise(F.lit("")))

    # How far the text is dealt with after each cut.
    reach = F.aggregate("_cuts", F.array().cast("array<bigint>"), lambda acc, c: F.concat(
        acc, F.array(F.greatest(c["last"], F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(0).cast("bigint"))))))
    rest = F.substring(octets, (F.element_at("_reach", -1) + 1).cast("int"), F.lit(2**31 - 1)).cast("string")
    clean = F.concat(F.array_join(F.transform("_cuts", piece), ""), rest)
    joined = docs.join(cuts, F.xxhash64("text") == F.col("_text_key"), "left").withColumn("_reach", reach)
    return joined.select(*[F.when(F.col("_cuts").isNull(), F.col(c)).otherwise(clean).alias(c) if c == "text" else F.col(c)
                           for c in docs.columns])


def private_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of identifiers of each kind in every document, and all spans to protect as text."""
    found = find_private_data(read_table(spark, data_dir, "documents"))

    def placed(k: int, kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), F.lit(k).alias("k"), F.concat_ws(
            ":", F.lit(kind), s["start"], s["end"]).alias("span")))

    def listed(kinds: tuple[str, ...]) -> Column:
        spans = F.array_sort(F.concat(*[placed(k, kind) for k, kind in enumerate(kinds)]))
        return F.array_join(F.transform(spans, lambda s: s["span"]), ",")

    return found.select("doc_id", *[F.size(kind).cast("bigint").alias(f"n_{kind}") for kind in KINDS],
                        F.sha2(listed(KINDS), 256).alias("base_sha256"), listed((*KINDS, TERM)).alias("spans"))
