"""Personal data in texts: direct identifiers, and the terms that give them away.

Direct identifiers are found by their form. Corpus counts then show how much a
word in the same text says about an identifier: the pointwise mutual information
of word and identifier, as a share of the information in the identifier itself.
Words at or above DISCLOSURE are masked wherever they occur.
All of it is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm.common import stored
from roadlake.sources.tables import read_table

#: Forms by kind, in the order in which spans are listed. Quantifiers are possessive, and each match starts
#: at the first character that can begin one, so that long runs of such characters are read once.
FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",  # shorter ones are no cards
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A character without which a text holds none of the kind.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
_BYTE = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|)"
LETTER = r"[\p{L}\p{M}]"
WORD = LETTER + "++"
#: Share of an identifier's information that a term may give away.
DISCLOSURE = 0.9
#: A term counts as seen with an identifier only if both are in so many different texts: in a single text, every word
#: that occurs nowhere else would seem to give the identifier away.
DIFFERENT_TEXTS = 3

_SPANS = "array<struct<start:int,end:int,value:string>>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column) -> Column:
    """``items`` cut into about as many blocks as each has items.

    A fold copies all that it has gathered at every step. Folding block by block
    keeps these copies short, so that a text with very many matches takes little
    longer than its length tells.
    """
    size = F.ceil(F.sqrt(F.size(items))).cast("int")
    starts = F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items), F.greatest(size, F.lit(1)))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda start: F.slice(items, start, size))


def located(text: Column, pattern: str) -> Column:
    """[(start, end, value)] of every match in ``text``, in code points, from the lengths of what lies between."""
    parts = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    none = F.array().cast(_SPANS)

    def state(at: Column, spans: Column) -> Column:
        return F.struct(at.alias("at"), spans.alias("spans")).cast(f"struct<at:int,spans:{_SPANS}>")

    def add(so_far: Column, part: Column) -> Column:
        start = so_far["at"] + part["gap"]
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), end.alias("end"), part["match"].alias("value"))
        return F.when(part["match"].isNull(), so_far).otherwise(state(end, F.concat(so_far["spans"], F.array(span))))

    def add_block(so_far: Column, block: Column) -> Column:
        return F.aggregate(block, state(so_far["at"], none), add, lambda found: state(found["at"], F.concat(so_far["spans"], found["spans"])))

    return _bound(parts, lambda found: F.aggregate(_blocks(found), state(F.lit(0), none), add_block, lambda so_far: so_far["spans"]))


def replaced(text: Column, spans: Column, put: Callable[[Column, Column], Column]) -> Column:
    """``text`` with the sorted ``spans`` replaced by ``put(span, start)``.

    Where spans overlap, a later one replaces, from ``start`` on, only what earlier ones have left.
    """
    def state(at: Column, pieces: Column) -> Column:
        return F.struct(at.alias("at"), pieces.alias("pieces")).cast("struct<at:int,pieces:array<string>>")

    def add_block(so_far: Column, block: Column) -> Column:
        begin = so_far["at"]

        def add(own: Column, span: Column, near: Column) -> Column:
            start = F.greatest(span["start"], own["at"])
            piece = F.concat(F.substring(near, own["at"] - begin + 1, start - own["at"]), put(span, start))
            return F.when(span["end"] <= own["at"], own).otherwise(state(span["end"], F.concat(own["pieces"], F.array(piece))))

        end = F.array_max(F.transform(block, lambda span: span["end"]))
        return _bound(F.substring(text, begin + 1, F.greatest(end - begin, F.lit(0))), lambda near: F.aggregate(
            block, state(begin, F.array()), lambda own, span: add(own, span, near),
            lambda own: state(own["at"], F.concat(so_far["pieces"], F.array(F.array_join(own["pieces"], ""))))))

    return _bound(spans, lambda found: F.aggregate(_blocks(found), state(F.lit(0), F.array()), add_block, lambda so_far: F.concat(
        F.array_join(so_far["pieces"], ""), F.substring(text, so_far["at"] + 1, F.length(text)))))


def _luhn(digits: Column) -> Column:
    def worth(digit: Column, place: Column) -> Column:
        number = digit.cast("int") * (place % 2 + 1)
        return F.when(number > 9, number - 9).otherwise(number)

    reversed_digits = F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), F.lit(0))
    return F.aggregate(F.transform(reversed_digits, worth), F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        "card": F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def identifiers(text: Column) -> Column:
    """[(kind, start, end, value)] of the direct identifiers in ``text``, in order of FORMS and start."""
    def of(kind: str) -> Column:
        spans = F.filter(located(text, FORMS[kind]), lambda span: _valid(kind, span["value"]))
        if kind in NEEDS:
            spans = F.when(text.contains(NEEDS[kind]), spans).otherwise(F.array().cast(_SPANS))
        return F.transform(spans, lambda span: F.struct(
            F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"), span["value"].alias("value")))

    return F.concat(*map(of, FORMS))


def _outside(text: Column, spans: Column) -> Column:
    """``text`` with every character in ``spans`` replaced by a space, so that all other positions stay."""
    places = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    return F.when(F.size(spans) == 0, text).otherwise(
        replaced(text, places, lambda span, start: F.repeat(F.lit(" "), span["end"] - start)))


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))


def _revealing_terms(found: DataFrame, words: DataFrame, rows: int) -> DataFrame:
    """The terms that tell DISCLOSURE or more of some identifier.

    A term is that telling only if it occurs in few texts besides the
    identifier's, so more frequent terms are left out before terms and
    identifiers of a text are paired.
    """
    values = F.transform("identifiers", lambda s: F.concat(s["kind"], F.lit(":"), s["value"]))
    held = found.select("row", F.explode(F.array_distinct(values)).alias("i")).groupBy("row", "i").agg(F.count("*").alias("n"))
    information = -F.log2(F.col("documents") / rows)
    least = F.pow(F.lit(2.0), (DISCLOSURE - 1) * information)  # share of a term's texts that must hold the identifier
    known = (held.groupBy("i").agg(F.sum("n").alias("documents"), F.count_distinct("row.text_key").alias("texts"))
             .where((F.col("texts") >= DIFFERENT_TEXTS) & (information > 0)).select("i", "documents", least.alias("least")))
    held = stored(held.join(known, "i"), "recurring-identifiers")

    most = held.groupBy("row").agg(F.max(F.col("documents") / F.col("least")).alias("most"))
    beside = found.select("row", "words").join(most, "row").select("row", "most", F.explode("words").alias("term")).distinct()
    rare = beside.join(words.where(F.col("occurrences") >= DIFFERENT_TEXTS), "term").where("occurrences <= most")
    together = (rare.select("row", "term", "occurrences").join(held, "row").where("occurrences <= documents / least")
                .groupBy("i", "term").agg(F.sum("n").alias("together"), F.count_distinct("row.text_key").alias("texts"),
                                          F.first("occurrences").alias("occurrences"), F.first("least").alias("least")))
    return together.where((F.col("texts") >= DIFFERENT_TEXTS) & (F.col("together") >= F.col("least") * F.col("occurrences"))).select("term").distinct()


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, identifiers, terms) of every row; positions are code points, ends exclusive.

    ``text_key`` tells apart rows that share a doc_id. A null text counts as
    empty. Terms are words that give away an identifier of any text; they are
    listed wherever they occur, also in texts without that identifier.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    row = F.struct("doc_id", "text_key").alias("row")  # equal also where both ids are null
    spotted = texts.withColumn("identifiers", identifiers(F.col("text")))
    outside = _outside(F.col("text"), F.col("identifiers"))
    found = stored(spotted.select("doc_id", "text_key", "identifiers", F.when(F.size("identifiers") > 0, _words(F.lower(outside))).alias("words")),
                   "identifiers")
    words = spotted.select(F.explode(_words(F.lower(outside))).alias("term")).groupBy("term").agg(F.count("*").alias("occurrences"))
    revealing = stored(_revealing_terms(found.where(F.size("identifiers") > 0).select(row, "identifiers", "words"), words, found.count()), "revealing-terms")
    if revealing.isEmpty():
        return found.select("doc_id", "text_key", "identifiers", F.array().cast("array<struct<start:int,end:int>>").alias("terms"))

    spelled = spotted.select(row, F.explode(_words(outside)).alias("word")).withColumn("term", F.lower("word"))
    hits = spelled.join(revealing, "term").groupBy("row").agg(F.array_join(F.collect_set("word"), "|").alias("any"))
    pattern = F.concat(F.lit(rf"(?<!{LETTER})(?:"), "any", F.lit(rf")(?!{LETTER})"))
    places = F.transform(located(outside, pattern), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    terms = (texts.withColumn("row", row).join(hits, "row").dropDuplicates(["row"]).withColumn("identifiers", identifiers(F.col("text")))
             .select("row", places.alias("terms")))
    return found.withColumn("row", row).join(terms, "row", "left").select(
        "doc_id", "text_key", "identifiers", F.coalesce("terms", F.array().cast("array<struct<start:int,end:int>>")).alias("terms"))


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with identifiers replaced by their kind in angle brackets and revealing terms by ``<term>``.

    Where spans overlap, the part not yet covered gets the later one's mark.
    Other columns and texts without findings stay as they are.
    """
    spans = F.concat(
        F.transform("identifiers", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))),
        F.transform("terms", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit("term").alias("kind"))))
    found = (find_personal_data(docs).withColumn("_spans", F.sort_array(spans)).where(F.size("_spans") > 0)
             .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "_spans").dropDuplicates(["_id", "_key"]))
    joined = docs.join(found, F.xxhash64(F.coalesce(docs["text"], F.lit(""))).eqNullSafe(F.col("_key"))
                       & docs["doc_id"].eqNullSafe(F.col("_id")), "left")

    masked = replaced(F.col("text"), F.col("_spans"), lambda span, start: F.concat(F.lit("<"), span["kind"], F.lit(">")))
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(masked)
    return joined.withColumn("text", text).select(*docs.columns)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = find_personal_data(read_table(spark, folder, "documents"))

    def listed(spans: str, kind) -> Column:
        return F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"], s["end"]))

    base = listed("identifiers", lambda s: s["kind"])

    def count(kind: str) -> Column:
        return F.size(F.filter("identifiers", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, FORMS), F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
                        F.array_join(F.concat(base, listed("terms", lambda s: F.lit("term"))), ",").alias("spans"))
