"""Find and mask personal data, and the words that give it away.

Identifiers (mail addresses, IP addresses, payment cards, phone numbers) are found by pattern. Words
are weighed by information theory: over the corpus, how much of the information that singles out an
identifier does a word near it carry? Words beyond a threshold are generalised, near certain ones removed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from elevclim.plans.common import save_in_workspace

KINDS = ("email", "ip", "card", "phone", "word")

# Possessive quantifiers and the look-behinds only spare hopeless tries; they match the same.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Numbers in their usual grouping, for those that run into another number and so fail above.
GROUPED_PATTERNS = {
    "card": r"(?<![0-9])[0-9]{4}(?:[\x20-]?[0-9]{4}){3}(?![0-9])",
    "phone": r"\+[0-9]{1,3}[\x20.-]?\(?[0-9]{2,4}\)?[\x20.-]?[0-9]{3}[\x20.-]?[0-9]{4}(?![0-9])",
}

# Characters on either side of an identifier in which words count as near it.
CONTEXT_CHARS = 100
# Surroundings that share this part of their words are versions of one passage.
SAME_PASSAGE = 0.7
# Shares of an identifier's information.
GENERALISE_FROM, REMOVE_FROM = 0.9, 0.99

_WORD = r"\p{L}{3,}+"
_PREFIX_BLOCK = 256


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_valid(kind: str, match: Column) -> Column:
    """Whether a pattern's match is what it looks like."""
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: part.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"))
    if kind == "card":
        return _with(_digits(match), lambda d: F.length(d).between(16, 19) & F.call_function("luhn_check", d))
    if kind == "phone":
        return F.length(_digits(match)).between(8, 15)
    return F.lit(True)


def _spans(text: Column, pattern: Column, kind: str) -> Column:
    """Valid matches as an array of ``kind`` (its place in ``KINDS``), ``start``, ``end`` in code points.

    A match starts after all text pieces and matches before it. These lengths are added up in blocks,
    so that the work stays small for texts with very many matches.
    """

    def length(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), lambda total, x: total + x["gap"] + x["size"])

    def place(block: Column, before: Column) -> Column:
        def span(x: Column, i: Column) -> Column:
            start = before + length(F.slice(block, F.lit(1), i)) + x["gap"]
            return F.struct(
                F.lit(KINDS.index(kind)).alias("kind"), start.alias("start"), (start + x["size"]).alias("end"), x["valid"].alias("valid")
            )

        return F.transform(block, span)

    def locate(matches: Column) -> Column:
        parts = F.zip_with(
            F.slice(F.split(text, pattern), F.lit(1), F.size(matches)),
            matches,
            lambda gap, m: F.struct(F.length(gap).alias("gap"), F.length(m).alias("size"), _is_valid(kind, m).alias("valid")),
        )
        blocks = _with(
            parts,
            lambda all_parts: F.transform(
                F.sequence(F.lit(0), F.floor((F.size(all_parts) - 1) / _PREFIX_BLOCK).cast("int")),
                lambda k: F.slice(all_parts, k * _PREFIX_BLOCK + 1, F.lit(_PREFIX_BLOCK)),
            ),
        )
        placed = _with(
            blocks,
            lambda all_blocks: _with(
                F.transform(all_blocks, length),
                lambda lengths: F.transform(
                    all_blocks,
                    lambda block, k: place(block, F.aggregate(F.slice(lengths, F.lit(1), k), F.lit(0), lambda a, b: a + b)),
                ),
            ),
        )
        return F.transform(
            F.filter(F.flatten(placed), lambda s: s["valid"]),
            lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
        )

    nothing = F.array().cast("array<struct<kind:int,start:int,end:int>>")
    return _with(
        F.regexp_extract_all(text, pattern, F.lit(0)), lambda matches: F.when(F.size(matches) > 0, locate(matches)).otherwise(nothing)
    )


def identifier_spans(text: Column) -> Column:
    """Identifiers of a text that match ``PATTERNS``: leftmost first, without overlap within a kind."""
    return F.concat(*(_spans(text, F.lit(pattern), kind) for kind, pattern in PATTERNS.items()))


def _apart(spans: Column, others: Column) -> Column:
    """The spans that overlap none of ``others``."""
    return F.filter(spans, lambda s: ~F.exists(others, lambda o: (s["start"] < o["end"]) & (o["start"] < s["end"])))


def _grouped_spans(text: Column) -> Column:
    return F.concat(*(_spans(text, F.lit(pattern), kind) for kind, pattern in GROUPED_PATTERNS.items()))


def _any_of(words: Column) -> Column:
    """A pattern for whole words out of an array of letters-only words."""
    return F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(words, "|"), F.lit(r")(?!\p{L})"))


def _words(text: Column) -> Column:
    """The different words of a text, in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0)))


def _placed_lines(text: Column) -> Column:
    """The lines of a text, each as ``line`` and ``place``, a hash of it and the lines beside it."""

    def placed(lines: Column, marks: Column) -> Column:
        return F.transform(
            lines,
            lambda line, i: F.struct(
                line.alias("line"), F.xxhash64(F.get(marks, i - 1), F.get(marks, i), F.get(marks, i + 1)).alias("place")
            ),
        )

    return _with(F.split(text, "\n"), lambda lines: _with(F.transform(lines, lambda x: F.xxhash64(x)), lambda marks: placed(lines, marks)))


def _unlike(one: str, other: str) -> Column:
    """Whether two surroundings of a word, as arrays of words, are separate passages; the word itself does not count."""
    shared = F.size(F.array_intersect(one, other)) - 1
    return shared < SAME_PASSAGE * (F.greatest(F.size(one), F.size(other)) - 1)


def _chance(near: Column, lines: Column, rate: Column) -> Column:
    """Bound on the chance that a word on ``lines`` lines, one of them near an identifier, is so on ``near`` or more.

    This is Chernoff's bound for the other lines, each near an identifier at ``rate``.
    """
    others = F.greatest(lines - 1, F.lit(1))
    rate = F.least(rate, F.lit(0.999))
    part = F.least((near - 1) / others, F.lit(1.0))
    rest = F.when(part < 1, (1 - part) * F.log((1 - part) / (1 - rate))).otherwise(0.0)
    return F.when((lines < 2) | (part <= rate), 1.0).otherwise(F.exp(-others * (part * F.log(part / rate) + rest)))


def revealing_words(
    docs: DataFrame,
    context_chars: int = CONTEXT_CHARS,
    threshold: float = GENERALISE_FROM,
) -> DataFrame:
    """Words that disclose an identifier: ``word`` and ``share`` of the identifier's information.

    With ``p`` the chance of the identifier on a line, and ``q`` that chance on a line with the word,
    the share is the pointwise mutual information ``log(q / p)`` over the information ``-log(p)``.
    Equal surroundings count once, as do equal lines between equal lines, so that copies of a passage are
    no evidence. A line that recurs in other places, such as a licence, counts for each.

    Any rare word that happens to stand near an identifier would have a high share. So a word also needs
    one of these: it is part of the mail address it stands near; or it stands in separate passages near
    the identifier, or near identifiers of any kind, more often than chance would bring about for any word.
    """
    text = F.col("text")
    found = docs.where("text is not null").select("text", F.explode(identifier_spans(text)).alias("at"))
    before = F.greatest(F.col("at.start") - context_chars, F.lit(0))
    near = found.select(
        F.substring(text, F.col("at.start") + 1, F.col("at.end") - F.col("at.start")).alias("identifier"),
        F.substring(text, before + 1, F.col("at.start") - before).alias("left"),
        F.substring(text, F.col("at.end") + 1, F.lit(context_chars)).alias("right"),
    ).distinct()
    near = save_in_workspace(near, "near-identifiers")
    # The outermost words can be cut off.
    cut_left = F.when(F.length("left") < context_chars, F.col("left")).otherwise(F.regexp_replace("left", r"^\S+", ""))
    cut_right = F.when(F.length("right") < context_chars, F.col("right")).otherwise(F.regexp_replace("right", r"\S+$", ""))
    around = near.select("identifier", _words(F.concat_ws(" ", cut_left, cut_right)).alias("words"))
    # In this order, versions of a passage mostly lie together, and the first and last are unlike if any are.
    passage = F.array_sort(F.transform("words", lambda w: F.hash(w)))
    address = _words(F.substring_index("identifier", "@", 1))
    pairs = (
        around.select("identifier", passage.alias("passage"), F.explode("words").alias("word"))
        .groupBy("identifier", "word")
        .agg(F.count(F.lit(1)).alias("together"), F.min("passage").alias("first"), F.max("passage").alias("last"))
        .withColumn("named", F.array_contains(address, F.col("word")))
        .withColumn("apart", _unlike("first", "last"))
    )
    pairs = save_in_workspace(pairs, "words-near-identifiers")
    candidates = (
        pairs.groupBy("word")
        .agg(
            F.sum("together").alias("near"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max(F.col("named") | F.col("apart")).alias("tied"),
        )
        .select("word", "near", "tied", _unlike("first", "last").alias("spread"))
        .where(F.col("tied") | F.col("spread"))
        .drop("tied")
    )
    candidates = save_in_workspace(candidates, "candidate-words")

    lines = docs.where("text is not null").select(F.inline(_placed_lines(text)))
    words = (
        lines.select("place", F.explode(_words(F.col("line"))).alias("word"))
        .join(candidates.select("word"), "word")
        .groupBy("word")
        .agg(F.approx_count_distinct("place", 0.05).alias("lines"))
        .join(candidates, "word")
    )
    own = around.groupBy("identifier").agg(F.count(F.lit(1)).alias("occurs"), F.sum(F.size("words")).alias("around"))
    total = F.lit(float(lines.agg(F.approx_count_distinct("place", 0.02)).first()[0] + 1))
    # How many words would stand as often near the identifier, or near any, if words were strewn at random.
    by_chance = F.col("around") * _chance(F.col("together"), F.col("lines"), F.col("occurs") / total)
    by_chance_near_any = F.lit(pairs.select("word").distinct().count()) * _chance(F.col("near"), F.col("lines"), F.lit(near.count()) / total)
    is_evident = F.col("named") | (F.col("apart") & (by_chance < 1)) | (F.col("spread") & (by_chance_near_any < 1))
    given_word = F.least(F.col("together") / F.col("lines"), F.lit(1.0))
    share = 1 + F.log(given_word) / F.log(F.greatest(total / F.col("occurs"), F.lit(2.0)))
    judged = pairs.join(words, "word").join(own, "identifier").where(is_evident).groupBy("word").agg(F.max(share).alias("share"))
    return save_in_workspace(judged.where(F.col("share") >= threshold), "revealing-words")


def _with_own_words(docs: DataFrame, words: DataFrame) -> DataFrame:
    """``docs`` as ``doc``, beside the revealing words of each text: ``general`` and ``removed``."""
    packed = docs.select(F.struct(*docs.columns).alias("doc"))
    nothing = F.array().cast("array<string>")
    if words.isEmpty():
        return packed.withColumns({"general": nothing, "removed": nothing})
    own = (
        docs.select(F.xxhash64("text").alias("mark"), F.explode(_words(F.col("text"))).alias("word"))
        .join(words, "word")
        .groupBy("mark")
        .agg(
            F.array_sort(F.collect_set(F.when(F.col("share") < REMOVE_FROM, F.col("word")))).alias("general"),
            F.array_sort(F.collect_set(F.when(F.col("share") >= REMOVE_FROM, F.col("word")))).alias("removed"),
        )
    )
    # Stored, its size is known, and the texts need not be moved to join it while it is small.
    own = save_in_workspace(own, "own-words")
    joined = packed.withColumn("mark", F.xxhash64("doc.text")).join(own, "mark", "left")
    return joined.select("doc", *(F.coalesce(c, nothing).alias(c) for c in ("general", "removed")))


def _mask(text: Column, pattern: Column, kind: str, label: str) -> Column:
    """Replace the valid matches of ``pattern``."""

    def replace(matches: Column) -> Column:
        labels = F.transform(matches, lambda m: F.when(_is_valid(kind, m), F.lit(label)).otherwise(m))
        parts = F.zip_with(F.split(text, pattern), labels, lambda gap, m: F.concat(gap, F.coalesce(m, F.lit(""))))
        return F.array_join(parts, "")

    return _with(F.regexp_extract_all(text, pattern, F.lit(0)), lambda m: F.when(F.size(m) > 0, replace(m)).otherwise(text))


def find_private_data(docs: DataFrame, words: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``identifiers`` and ``more``, arrays of spans.

    ``identifiers`` match the patterns. ``more`` are numbers that run into others, and ``words``
    (see ``revealing_words``); they overlap no identifier. A span is ``kind`` (its place in ``KINDS``),
    ``start`` and ``end`` in code points. Null texts have no spans. Copies get equal spans. An empty
    table gives no rows; other columns are ignored.
    """
    text = F.coalesce("doc.text", F.lit(""))
    own = F.concat("general", "removed")
    nothing = F.array().cast("array<struct<kind:int,start:int,end:int>>")
    more = F.concat(
        _grouped_spans(text), F.when(F.size(own) > 0, _spans(text, _any_of(own), "word")).otherwise(nothing)
    )
    return (
        _with_own_words(docs.select("doc_id", "text"), words)
        .withColumn("identifiers", identifier_spans(text))
        .select("doc.doc_id", "identifiers", _apart(more, F.col("identifiers")).alias("more"))
    )


def mask_private_data(docs: DataFrame, words: DataFrame) -> DataFrame:
    """``docs`` with identifiers in ``text`` replaced by their kind and ``words`` generalised or removed.

    Columns stay as they are; null texts stay null.
    """
    text = F.col("doc.text")
    steps = {kind: (F.lit(pattern), kind, f"<{kind.upper()}>") for kind, pattern in PATTERNS.items()}
    steps |= {f"grouped_{kind}": (F.lit(pattern), kind, f"<{kind.upper()}>") for kind, pattern in GROUPED_PATTERNS.items()}
    masked = _with_own_words(docs, words).withColumn("masked", text)
    for pattern, kind, label in steps.values():
        masked = masked.withColumn("masked", _mask(F.col("masked"), pattern, kind, label))
    for column, label in (("general", "<WORD>"), ("removed", "")):
        masked = masked.withColumn(
            "masked",
            F.when(F.size(column) > 0, F.regexp_replace("masked", _any_of(F.col(column)), F.lit(label))).otherwise(F.col("masked")),
        )
    return masked.select(*(F.col("masked" if c == "text" else f"doc.{c}").alias(c) for c in docs.columns))


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by kind and start, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def private_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the personal data in the documents table."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = find_private_data(docs, revealing_words(docs))

    def count(kind: str) -> Column:
        found_kind = F.filter("identifiers", lambda s: s["kind"] == KINDS.index(kind))
        return F.size(found_kind).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, PATTERNS),
        F.sha2(_listed(F.col("identifiers")), 256).alias("base_sha256"),
        _listed(F.concat("identifiers", "more")).alias("spans"),
    )
