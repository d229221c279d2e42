"""Personal data in text, and the words that give it away.

Addresses, card numbers and phone numbers are found by form. Words in the same
text can reveal them as well: when a word occurs almost only together with a
protected value, a reader who sees the word can tell the value. The corpus
tells how strongly. For a value v and a word w, both counted in distinct texts
out of N, the share of v among the texts with w is estimated as

    p(v | w) = (n(v, w) + smoothing * p(v)) / (n(w) + smoothing),  p(v) = n(v) / N

so that a word seen once or twice counts for a little less than one seen often.
The word gives the information log(p(v | w) / p(v)) about v (pointwise mutual
information), and knowing v itself is worth log(1 / p(v)). A word that gives at
least the share `threshold` of that is disclosing, also for a value found in
one text only. Disclosing words are generalised to [TERM], wherever they stand
in a text that holds the value, and the values removed.

Defined cases: a NULL text is empty and has no spans; every row gives one row,
repeated rows included; an empty table gives an empty result. Only doc_id and
text are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridload.llm.spans import SPAN, Kind, labelled, redacted, with_spans, written
from gridload.sources.tables import checkpointed


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits in the value pass the Luhn checksum."""
    digits = F.split(F.reverse(_digits(value)), "")

    def add(total: Column, step: Column) -> Column:
        digit = step["d"] * F.when(step["i"] % 2 == 1, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    steps = F.transform(digits, lambda d, i: F.struct(F.coalesce(d.try_cast("int"), F.lit(0)).alias("d"), i.alias("i")))
    return F.aggregate(steps, F.lit(0), add) % 10 == 0


def _octets(value: Column) -> Column:
    bare = lambda part: F.ltrim(part, F.lit("0"))
    return F.forall(F.split(value, r"\."), lambda part: (F.length(bare(part)) < 3) | ((F.length(bare(part)) == 3) & (bare(part) <= "255")))


# The local part of an address is tried only where it can begin, so that a long
# run of its characters is read once.
VALUES = [
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", mark="@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _octets),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){15,}+", lambda m: F.length(_digits(m)).between(16, 19) & passes_luhn(m)),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(8, 15), "+"),
]
NAMES = [k.name for k in VALUES]

# Weight, in texts, of the assumption that a word tells nothing about a value.
SMOOTHING = 0.25

# Size of the table that tells which texts may be repeated.
REPEAT_BITS = 1 << 22

# A word of letters, perhaps with closing punctuation after it.
WORD = r"(?<![^\x20\x09-\x0D])\p{L}[\p{L}'-]*+(?=[.,;:!?)]*+(?:[\x20\x09-\x0D]|$))"


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def _key(text: Column) -> Column:
    return F.struct(F.xxhash64(text).alias("hash"), F.crc32(F.encode(text, "UTF-8")).alias("crc"))


def _word(text: Column) -> Column:
    return F.xxhash64(F.lower(text))


def _holders(found: DataFrame) -> DataFrame:
    """Every text that holds a value, once: its key, values and words."""
    def identified(kind: str) -> Column:
        same = F.lower if kind in ("email", "ip") else _digits
        return F.transform(kind, lambda s: F.xxhash64(F.lit(kind), same(s["value"])))

    words = F.transform(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), _word)
    return (
        found.select(_key(F.col("text")).alias("key"), F.array_distinct(F.concat(*(identified(k) for k in NAMES))).alias("values"), F.array_distinct(words).alias("words"))
        .dropDuplicates(["key"])
    )


def _groups(holders: DataFrame) -> DataFrame:
    """The groups of values that each text holds. Values that occur in exactly the
    same texts are disclosed by the same words, so they are one group, named by
    their number of texts and two checksums of them."""
    found = holders.select("key", F.explode("values").alias("value"))
    texts = [F.count("*").alias("with_value"), F.bit_xor("key.hash").alias("hashes"), F.sum("key.crc").alias("crcs")]
    named = checkpointed(found.groupBy("value").agg(*texts)).select("value", F.struct("with_value", "hashes", "crcs").alias("values"))
    return found.join(named, "value").select("key", "values").distinct()


def _pairs(holders: DataFrame) -> DataFrame:
    """Every group of values with every word of each text that holds it."""
    return holders.select("key", "words").join(_groups(holders), "key").select("key", "values", F.explode("words").alias("word"))


def _distinct_texts(texts: DataFrame) -> DataFrame:
    """Every text once. Only texts whose key may occur again are moved: those whose
    bit is set in a table of fixed size. With very many repeated texts it lets
    others through, which changes nothing but the work."""
    bit = F.pmod(F.xxhash64("text"), F.lit(REPEAT_BITS))
    repeated = texts.groupBy(_key(F.col("text")).alias("key")).count().where("count > 1").select(F.pmod("key.hash", F.lit(REPEAT_BITS)).alias("bit"))
    table = repeated.groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    placed = texts.select("text", F.bitmap_bucket_number(bit).alias("bucket"), F.bitmap_bit_position(bit).cast("int").alias("at"))
    byte = F.conv(F.hex(F.expr("substring(bits, at div 8 + 1, 1)")), 16, 10).cast("int")
    again = F.coalesce(F.expr("shiftright(byte, at % 8) & 1") == 1, F.lit(False))
    marked = placed.join(F.broadcast(checkpointed(table)), "bucket", "left").withColumn("byte", byte)
    return marked.where(~again).select("text").unionByName(marked.where(again).select("text").distinct())


def _marked(text: Column, terms: Column) -> Column:
    """Spans of the words of the text that are among the terms."""
    def add(done: Column, step: Column) -> Column:
        start = done["at"] + F.length(step["gap"])
        end = start + F.length(step["word"])
        span = F.array(F.struct(start.alias("start"), end.alias("end"), F.lower(step["word"]).alias("value")))
        hit = F.array_contains(terms, _word(step["word"]))
        return F.struct(end.alias("at"), F.when(hit, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    steps = F.zip_with(F.slice(F.split(text, WORD, -1), 1, F.size(words)), words, lambda g, w: F.struct(g.alias("gap"), w.alias("word")))
    none = F.array().cast(SPAN)
    return F.when(terms.isNull(), none).otherwise(F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"]))


def disclosing_words(texts: DataFrame, pairs: DataFrame, threshold: float, smoothing: float) -> DataFrame:
    """Pairs of value group and word in which the word discloses the values."""
    pieces = F.array_distinct(F.split(F.lower("text"), r"[.,;:!?)]*+[\x20\x09-\x0D]++|[.,;:!?)]++$"))
    words = (
        _distinct_texts(texts).select(F.explode(pieces).alias("word")).select(F.xxhash64("word").alias("word"))
        .groupBy("word").agg(F.count("*").alias("with_word"))
    )
    total = texts.select(_key(F.col("text")).alias("key")).distinct().agg(F.count("*").alias("total"))
    share = F.col("values.with_value") / F.col("total")
    given = (F.col("both") + smoothing * share) / (F.col("with_word") + smoothing)
    return (
        pairs.groupBy("values", "word").agg(F.count("*").alias("both"))
        .join(words, "word")
        .crossJoin(F.broadcast(total))
        .where((share < 1) & (F.log(given / share) >= -F.log(share) * threshold))
        .select("values", "word")
    )


def find_private_data(documents: DataFrame, threshold: float = 0.9, smoothing: float = SMOOTHING, whole: bool = True) -> DataFrame:
    """One row per document with its text and its spans: email, ip, card, phone
    and term, the words that disclose one of its values. Unless `whole`, the text
    is NULL where there are no spans."""
    texts = _texts(documents)
    holds = F.greatest(*(F.size(k) for k in NAMES)) > 0
    found = checkpointed(with_spans(texts, "text", VALUES).withColumn("text", F.when(holds | F.lit(whole), F.col("text"))))
    holders = checkpointed(_holders(found.where(holds)))
    pairs = checkpointed(_pairs(holders))
    terms = (
        pairs.join(checkpointed(disclosing_words(texts, pairs, threshold, smoothing)), ["values", "word"])
        .groupBy("key").agg(F.collect_set("word").alias("terms"))
    )
    # Only texts with values can have terms; the others needn't be moved for the join.
    joined = found.where(holds).withColumn("key", _key(F.col("text"))).join(terms, "key", "left")
    marked = joined.withColumn("term", _marked(F.col("text"), F.col("terms"))).drop("key", "terms")
    return marked.unionByName(found.where(~holds).withColumn("term", F.array().cast(SPAN)))


def redact_private_data(documents: DataFrame, threshold: float = 0.9, smoothing: float = SMOOTHING) -> DataFrame:
    """Documents as doc_id and text, values and disclosing words replaced by
    their kind."""
    labels = F.concat(*(labelled(k) for k in [*NAMES, "term"]))
    return find_private_data(documents, threshold, smoothing).select("doc_id", redacted(F.col("text"), labels).alias("text"))


def private_data_report(documents: DataFrame) -> DataFrame:
    """Counts of each kind of value per document, a digest of their spans and
    all spans as text, ordered by kind and start."""
    base = F.concat(*(written(F.col(k), k) for k in NAMES))
    return find_private_data(documents, whole=False).select(
        "doc_id",
        *(F.size(k).cast("long").alias(f"n_{k}") for k in NAMES),
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(base, written(F.col("term"), "term")), ",").alias("spans"),
    )
