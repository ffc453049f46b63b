"""Personal data in texts: known forms first, then identifiers in the contexts these occur in.

All steps are DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlens.llm.common import documents, key_filter, stored, with_numbers
from eventlens.sources.files import write_table

MIN_SEEDS = 3
MIN_CONFIDENCE = 0.8
ROUNDS = 3

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
_SPACE = r"[\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Form:
    """A kind of personal data: the ``pattern`` that finds it, the ``hint`` a text must
    match to be searched at all, and what a match has to satisfy. ``spaced`` kinds are
    written in several words."""

    kind: str
    pattern: str
    hint: str
    digits: tuple[int, int] | None = None
    luhn: bool = False
    whole: str | None = None
    spaced: bool = False


# Possessive quantifiers and the conditions at the start keep the search linear in long
# runs of characters; the matches are those of the plain patterns.
FORMS = (
    Form("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    Form("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "[0-9]\\.[0-9]", whole=rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
    Form("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9][\\x20-]?[0-9]", digits=(16, 19), luhn=True, spaced=True),
    Form("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "\\+[0-9]", digits=(8, 15), spaced=True),
)
# What may follow a context as an identifier: one word, or for kinds written in several
# words all that follow each other with digits. No such kind has more digits than
# MOST_WORDS, so none of its identifiers has more words.
MOST_WORDS = max(form.digits[1] for form in FORMS if form.spaced)
WORD = r"^[^\x20]+"
WORDS = rf"^(?:[^\x20]*[0-9][^\x20]*+(?:\x20[^\x20]*[0-9][^\x20]*+){{0,{MOST_WORDS - 1}}}|[^\x20]+)"


def _valid(form: Form, value: Column) -> Column:
    found = F.lit(True)
    digits = F.regexp_replace(value, "[^0-9]", "")
    if form.whole:
        found = found & value.rlike(form.whole)
    if form.digits:
        found = found & F.length(digits).between(*form.digits)
    if form.luhn:
        turned = F.reverse(digits)
        total = F.aggregate(
            F.sequence(F.lit(1), F.length(digits)),
            F.lit(0),
            lambda sum_, i: sum_ + _luhn_part(F.substring(turned, i, F.lit(1)).cast("int"), i),
        )
        found = found & F.when(F.length(digits).between(*form.digits), total % 10 == 0).otherwise(False)
    return found


def _luhn_part(digit: Column, place: Column) -> Column:
    return F.when(place % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))


def known_forms(docs: DataFrame) -> DataFrame:
    """Every match of ``FORMS`` in ``docs`` (``row``, ``text``): ``row``, ``kind`` (its
    number in ``FORMS``), ``start``, ``end`` (code points, end exclusive), ``value`` and
    ``first`` and ``second``, the two words before it in lower case."""
    parts = []
    for number, form in enumerate(FORMS):
        hit = F.col("text").contains("@") if form.hint == "@" else F.col("text").rlike(form.hint)
        cut = docs.where(hit).select(
            "row",
            F.split("text", form.pattern, -1).alias("between"),
            F.regexp_extract_all("text", F.lit(form.pattern), F.lit(0)).alias("found"),
        )
        # the text is between[0] found[0] between[1] found[1] ...
        pairs = cut.select("row", F.posexplode(F.arrays_zip("between", "found")).alias("place", "pair")).select(
            "row", "place", F.col("pair.between").alias("before"), F.col("pair.found").alias("value")
        )
        so_far = Window.partitionBy("row").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
        end = F.sum(F.length("before") + F.length("value")).over(so_far)
        spans = pairs.where("value is not null").withColumn("end", end)
        parts.append(
            spans.where(_valid(form, F.col("value"))).select(
                "row",
                F.lit(number).alias("kind"),
                (F.col("end") - F.length("value")).cast("long").alias("start"),
                F.col("end").cast("long").alias("end"),
                "value",
                "before",
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    # Words are cut off from the end, so their length and that of the text before do not matter.
    out = out.withColumn("spaced", F.translate("before", "\t\n\x0b\x0c\r", " " * 5)).withColumn("upto", F.rtrim("spaced"))
    second = F.when(F.col("spaced") != F.col("upto"), F.substring_index("upto", " ", -1)).otherwise("")
    out = out.withColumn("second", second)
    earlier = F.rtrim(F.substring("upto", F.lit(1), F.length("upto") - F.length("second")))
    first = F.when(F.col("second") != "", F.substring_index(earlier, " ", -1)).otherwise("")
    return out.select("row", "kind", "start", "end", "value", F.lower(first).alias("first"), F.lower("second").alias("second"))


def found_in_context(
    spark: SparkSession,
    docs: DataFrame,
    seeds: DataFrame,
    min_seeds: int = MIN_SEEDS,
    min_confidence: float = MIN_CONFIDENCE,
    rounds: int = ROUNDS,
) -> DataFrame:
    """Identifiers of no known form that stand where personal data stands.

    The two words before a seed (a match of ``known_forms``) are a pattern of its kind if
    they precede at least ``min_seeds`` different seeds. A pattern's confidence is the
    share of known identifiers among everything that follows it anywhere in ``docs``, an
    identifier's is that at least one of its patterns is right. In each of ``rounds``
    steps, identifiers of enough confidence become known and lend weight to their
    patterns. A pattern takes part if seeds alone are half of ``min_confidence`` of what
    follows it. Words without digits that mostly stand elsewhere, such as "me" after
    "write to", are no identifiers.

    Returns ``row``, ``kind``, ``start`` and ``end`` like ``known_forms``.
    """
    patterns = (
        seeds.where("first <> '' and second <> ''")
        .groupBy("kind", "first", "second")
        .agg(F.countDistinct("value").alias("seeds"), F.count("*").alias("hits"))
        .where(F.col("seeds") >= min_seeds)
        .select("kind", F.xxhash64("first", "second").alias("pattern"), "hits")
    )
    patterns = write_table(patterns, spark, "personal-patterns")
    empty = seeds.select("row", "kind", "start", "end").limit(0)

    def reliable(candidates: DataFrame, after: DataFrame) -> DataFrame:
        """The candidates that seeds follow often enough."""
        share = after.groupBy("pattern").agg(F.count("*").alias("times"))
        able = candidates.join(share, "pattern").where(F.col("hits") >= min_confidence / 2 * F.col("times"))
        return write_table(able.select("kind", "pattern", "hits", "times"), spark, "personal-contexts")

    wanted = key_filter(patterns, "pattern")
    if wanted.empty:
        return empty
    # All seeds are in these documents, so a pattern's share can only be lower over all.
    holders = seeds.select("row").distinct()
    near = docs.where(key_filter(holders, "row").may_hold(F.col("row")))
    patterns = reliable(patterns, _followers(near, wanted).join(holders, "row", "left_semi")).drop("times")
    wanted = key_filter(patterns, "pattern")
    if wanted.empty:
        return empty
    able = reliable(patterns, _followers(docs, wanted))
    wanted = key_filter(able, "pattern")
    if wanted.empty:
        return empty

    slots = _followers(docs, wanted, whole=True).join(able, "pattern")
    spaced = F.col("kind").isin([kind for kind, form in enumerate(FORMS) if form.spaced])
    value = F.when(spaced, F.regexp_extract("next", WORDS, 0)).otherwise(F.regexp_extract("next", WORD, 0))
    value = F.regexp_replace(value, r"[\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E]+$", "")
    slots = slots.withColumn("value", value).where("value <> ''")
    slots = write_table(slots.select("row", "place", "kind", "pattern", "times", "value"), spark, "personal-slots")
    slots = write_table(slots.join(_ordinary_words(docs, slots), "value", "left_anti"), spark, "personal-slots")
    known = seeds.select("kind", F.lower("value").alias("value")).distinct()
    for _ in range(rounds):
        weights = (
            slots.join(known, ["kind", "value"])
            .groupBy("kind", "pattern")
            .agg((F.count("*") / F.first("times")).alias("confidence"))
            .where(F.col("confidence") >= min_confidence / 2)
        )
        doubt = F.exp(F.sum(F.log(F.greatest(1 - F.col("confidence"), F.lit(1e-6)))))
        new = slots.join(weights, ["kind", "pattern"]).select("kind", "pattern", "value", "confidence").distinct()
        sure = new.groupBy("kind", "value").agg((1 - doubt).alias("sure")).where(F.col("sure") >= min_confidence)
        known = write_table(known.union(sure.select("kind", "value")).distinct(), spark, "personal-known")

    hits = slots.join(known, ["kind", "value"]).select("row", "place", "kind", "value")
    words = (
        docs.join(hits.select("row").distinct(), "row", "left_semi")
        .select("row", F.split("text", _SPACE, -1).alias("words"), F.regexp_extract_all("text", F.lit(_SPACE), F.lit(0)).alias("gaps"))
        .select("row", F.posexplode(F.arrays_zip("words", "gaps")).alias("place", "pair"))
    )
    before = Window.partitionBy("row").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    length = F.length("pair.words") + F.coalesce(F.length("pair.gaps"), F.lit(0))
    starts = words.select("row", "place", F.coalesce(F.sum(length).over(before), F.lit(0)).cast("long").alias("start"))
    return hits.join(starts, ["row", "place"]).select("row", "kind", "start", (F.col("start") + F.length("value")).alias("end"))


def _ordinary_words(docs: DataFrame, slots: DataFrame) -> DataFrame:
    """Each ``value`` in ``slots`` without digits or "@" that more documents hold elsewhere
    than in a slot."""
    plain = slots.where(~F.col("value").rlike("[0-9@]")).groupBy("value").agg(F.countDistinct("row").alias("here"))
    wanted = key_filter(plain, "value")
    words = F.array_distinct(F.split(F.lower("text"), _SPACE, -1))
    held = docs.select(F.explode(F.filter(words, lambda w: wanted.may_hold(w))).alias("value")).groupBy("value").count()
    return plain.join(held, "value").where(F.col("count") > 2 * F.col("here")).select("value")


def _followers(docs: DataFrame, wanted, whole: bool = False) -> DataFrame:
    """What follows the word pairs in filter ``wanted``: the pair's hash (``pattern``) and
    the ``next`` word; if ``whole``, also its ``row`` and ``place``, and as many more words as
    an identifier can have."""
    words = F.split(F.lower("text"), _SPACE, -1)
    last = F.lit(MOST_WORDS - 1 if whole else 0)

    def slots(w: Column) -> Column:
        place = F.when(F.size(w) > 2, F.sequence(F.lit(2), F.size(w) - 1)).otherwise(F.array().cast("array<int>"))
        pairs = F.transform(place, lambda i: F.struct(i.alias("place"), F.xxhash64(F.get(w, i - 2), F.get(w, i - 1)).alias("pattern")))
        chosen = F.filter(pairs, lambda p: wanted.may_hold_hash(F.xxhash64(p["pattern"])))
        return F.transform(
            chosen,
            lambda p: F.struct(
                p["place"].alias("place"),
                p["pattern"].alias("pattern"),
                F.array_join(F.slice(w, p["place"] + 1, last + 1), " ").alias("next"),
            ),
        )

    found = F.flatten(F.transform(F.array(words), slots))
    return docs.select("row", F.explode(found).alias("slot")).select("row", "slot.*")


def personal_data(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """All personal data in ``docs`` (``row``, ``text``): ``row``, ``kind``, ``start``,
    ``end`` and ``known`` (whether it has a known form). What is found in context and
    overlaps a known form is left out."""
    seeds = write_table(known_forms(docs), spark, "personal-seeds")
    known = seeds.select("row", "kind", "start", "end", F.lit(True).alias("known"))
    other = found_in_context(spark, docs, seeds)
    taken = known.select(F.col("row").alias("r"), F.col("start").alias("s"), F.col("end").alias("e"))
    free = other.join(taken, (F.col("row") == F.col("r")) & (F.col("start") < F.col("e")) & (F.col("s") < F.col("end")), "left_anti")
    return known.union(free.distinct().withColumn("known", F.lit(False)))


def _texts(docs: DataFrame) -> DataFrame:
    return with_numbers(docs, F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def redact(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in column ``text`` replaced by its kind, such as
    ``<email>``. All rows and other columns stay as they are; a null text stays null.
    Overlapping finds are replaced together, under the kind of the first."""
    docs = stored(docs)
    spans = write_table(personal_data(spark, _texts(docs)), spark, "personal-spans")
    found = spans.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end", "kind"))).alias("spans"))
    names = F.array(*[F.lit(f"<{form.kind}>") for form in FORMS])
    step = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out")),
        lambda done, span: F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(span["start"] < done["at"], done["out"])
            .otherwise(
                F.concat(
                    done["out"],
                    F.substring(F.col("text"), (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int")),
                    F.element_at(names, span["kind"] + 1),
                )
            )
            .alias("out"),
        ),
        lambda done: F.concat(done["out"], F.substring(F.col("text"), (done["at"] + 1).cast("int"), F.length("text"))),
    )
    rows = with_numbers(docs, F.struct("*").alias("__kept"))
    filled = key_filter(found, "row")
    suspect = filled.may_hold(F.col("row"))
    changed = (
        rows.where(suspect)
        .join(found, "row", "left")
        .select(F.col("__kept.text").alias("text"), "__kept", "spans")
        .withColumn("__new", F.when(F.col("spans").isNull(), F.col("text")).otherwise(step))
    )
    columns = [F.col("__new").alias(c) if c == "text" else F.col(f"__kept.`{c}`").alias(c) for c in docs.columns]
    return rows.where(~suspect).select("__kept.*").union(changed.select(*columns))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much personal data of each known form it holds, a checksum of
    these spans, and all spans as ``kind:start:end``."""
    docs = documents(spark, folder)
    spans = personal_data(spark, _texts(docs))
    named = F.element_at(F.array(*[F.lit(form.kind) for form in FORMS]), F.col("kind") + 1)
    spans = spans.withColumn("span", F.struct("kind", "start", F.concat_ws(":", named, "start", "end").alias("text")))
    counts = [F.count(F.when(F.col("known") & (F.col("kind") == k), 1)).alias(f"n_{form.kind}") for k, form in enumerate(FORMS)]

    def joined(spans_: Column) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(spans_)), lambda s: s["text"]), ",")

    per_row = spans.groupBy("row").agg(
        *counts, joined(F.when(F.col("known"), F.col("span"))).alias("base"), joined(F.col("span")).alias("spans")
    )
    ids = with_numbers(docs, F.col("doc_id"))
    return ids.join(per_row, "row", "left").select(
        "doc_id",
        *[F.coalesce(f"n_{form.kind}", F.lit(0)).cast("long").alias(f"n_{form.kind}") for form in FORMS],
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"),
    )
