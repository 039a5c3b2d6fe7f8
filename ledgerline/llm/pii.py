"""Finds and generalises personal data, with Spark expressions only.

Patterns find e-mail and IP addresses, card numbers and phone numbers. Other words can give
personal data away as well: a word that hardly ever occurs but next to it, or a name that
comes with one person's address. Corpus-wide counts say how much of the information (the
surprise) that personal data of a kind is next to a word, or that a certain value is on its
line, the word discloses: 0 for a word that says nothing, 1 for one that always comes with
it. Words above a threshold are generalised too, wherever they occur.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.frames import BROADCAST_ROWS, join_side, keep, let

SPAN = "struct<kind:string,start:bigint,end:bigint>"
TERM = "term"
# Array entries handled at once when adding up lengths.
_BLOCK = 256
# Characters in one piece of a text that is cut to be read in many places.
_PIECE = 1024
_LEAST = -(1 << 62)
# A longer line is taken as several lines, cut at white space where it has any.
_LINE = 400


@dataclass(frozen=True)
class Kind:
    """Matches of ``pattern`` that pass ``valid``; ``sign`` occurs in every match.

    Patterns give nothing back once matched, and begin at the start of a run of characters
    or where the last match ended. This finds the same as trying every place, in linear time.
    """

    name: str
    pattern: str
    sign: str
    valid: Callable[[Column], Column]


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         lambda m: F.lit(True)),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".",
         lambda m: F.forall(F.split(m, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "",
         lambda m: F.length(_digits(m)).between(13, 19) & F.call_function("luhn_check", _digits(m))),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", lambda m: F.length(_digits(m)).between(9, 15)),
)


def running(values: Column, first: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each entry of an array of numbers, what ``merge`` makes of all entries up to and with it.

    ``merge`` is a sum, a maximum or the like, and ``first`` a number that it leaves others unchanged by.
    """
    none = F.array().cast("array<bigint>")

    def results(part: Column, start: Column) -> Column:
        return F.aggregate(part, F.struct(start.alias("last"), none.alias("all")), lambda a, x: F.struct(
            merge(a["last"], x).alias("last"), F.array_append(a["all"], merge(a["last"], x)).alias("all")))["all"]

    def joined(blocks: Column) -> Column:
        ends = results(F.transform(blocks, lambda b: F.aggregate(b, first, merge)), first)
        return let(F.concat(F.array(first), ends), lambda starts: F.flatten(F.transform(blocks, lambda b, i: results(b, F.get(starts, i)))))

    last = F.floor((F.size(values) - 1) / _BLOCK).cast("int")
    return let(values, lambda all_: let(F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
                                                    lambda b: F.slice(all_, b * _BLOCK + 1, _BLOCK)), joined))


def running_totals(sizes: Column) -> Column:
    """For each entry of an array of numbers, the sum up to and with it."""
    return running(sizes, F.lit(0).cast("bigint"), lambda a, x: a + x)


def _running_max(values: Column) -> Column:
    return running(values, F.lit(_LEAST).cast("bigint"), lambda a, x: F.greatest(a, x))


def cut(text: Column) -> Column:
    """``text`` in pieces of ``_PIECE`` characters, from which ``part`` takes any stretch without going through the text."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PIECE}}}"), F.lit(0))


def part(pieces: Column, start: Column, end: Column) -> Column:
    """The characters of a text in ``pieces`` from ``start`` to ``end``, exclusive."""
    first, last = (F.floor(at / _PIECE).cast("int") for at in (start, end))
    return F.substr(F.array_join(F.slice(pieces, first + 1, last - first + 1), ""), (start - first * _PIECE).cast("int") + 1,
                    (end - start).cast("int"))


def _located(kind: str, text: Column, matches: Column, pattern: Column) -> Column:
    """The ``matches`` of ``pattern`` in ``text``, in order, with their kind and places."""
    between = F.transform(F.split(text, pattern, -1), lambda piece: F.length(piece).cast("bigint"))
    ends = let(between, lambda gaps: running_totals(F.transform(matches, lambda m, i: F.length(m) + F.get(gaps, i))))
    return F.transform(F.arrays_zip(matches.alias("match"), ends.alias("end")), lambda m: F.struct(
        F.lit(kind).alias("kind"), (m["end"] - F.length(m["match"])).alias("start"), m["end"].alias("end"), m["match"].alias("match")))


def find_patterns(docs: DataFrame, text_column: str = "text", output: str = "spans") -> DataFrame:
    """``docs`` with an array of ``kind``, ``start`` and ``end`` (in characters, end exclusive), by kind, then place.

    A null text has no spans.
    """
    text = F.coalesce(text_column, F.lit(""))
    found = {f"_{k.name}": F.when(F.contains(text, F.lit(k.sign)), F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0)))
             for k in KINDS}
    docs = docs.withColumns(found)

    def spans(kind: Kind) -> Column:
        matches = F.col(f"_{kind.name}")
        all_ = _located(kind.name, text, matches, F.lit(kind.pattern))
        valid = F.transform(F.filter(all_, lambda m: kind.valid(m["match"])), lambda m: F.struct(
            m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
        return F.when(F.size(matches) > 0, valid).otherwise(F.array().cast(f"array<{SPAN}>"))

    return docs.withColumn(output, F.concat(*map(spans, KINDS))).drop(*found)


def _neighbours(pieces: Column, span: Column) -> Column:
    """The words just before and after a span, in lower case, with their places."""
    reach = 64  # longer words have no entry
    before = part(pieces, F.greatest(span["start"] - reach, F.lit(0)), span["start"])
    after = part(pieces, span["end"], span["end"] + reach)
    word = r"[\p{L}\p{N}]+"
    left = F.regexp_extract(before, rf"(?<![\p{{L}}\p{{N}}])({word})[^\p{{L}}\p{{N}}]*$", 1)
    left_tail = F.length(F.regexp_extract(before, r"[^\p{L}\p{N}]*$", 0))
    right = F.regexp_extract(after, rf"^[^\p{{L}}\p{{N}}]*({word})", 1)
    right_head = F.length(F.regexp_extract(after, r"^[^\p{L}\p{N}]*", 0))

    def entry(found: Column, start: Column) -> Column:
        return F.struct(F.lower(found).alias("term"), start.cast("bigint").alias("start"), (start + F.length(found)).cast("bigint").alias("end"))

    both = F.array(entry(left, span["start"] - left_tail - F.length(left)), entry(right, span["end"] + right_head))
    return F.filter(both, lambda w: (w["term"] != "") & (w["end"] - w["start"] < reach))


def disclosing_terms(docs: DataFrame, threshold: float = 0.75, least_values: int = 5, text_column: str = "text",
                     spans: str = "spans") -> DataFrame:
    """Words (``term``) that disclose that personal data of a ``kind`` is next to them.

    ``disclosure`` is log(p(kind | term) / p(kind)) over -log p(kind), with shares of all
    words of the corpus. A term must neighbour at least ``least_values`` different values,
    so that copies of one document don't make a term.
    """
    text = F.col(text_column)
    entries = let(cut(text), lambda pieces: F.flatten(F.transform(spans, lambda span: F.transform(
        _neighbours(pieces, span), lambda word: F.struct(span["kind"].alias("kind"), word["term"].alias("term"),
                                                         part(pieces, span["start"], span["end"]).alias("value"))))))
    near = (docs.where(F.size(spans) > 0).select(F.explode(entries).alias("near")).select("near.*")
            .groupBy("kind", "term", "value").agg(F.count("*").alias("n")))
    near = keep(near.groupBy("kind", "term").agg(F.sum("n").alias("near"), F.count("*").alias("values")))
    candidates = keep(near.where(F.col("values") >= least_values).select(F.col("term").alias("candidate")).distinct())
    words = docs.select(F.explode(F.split(F.lower(text), r"[^\p{L}\p{N}]+")).alias("term"), F.lit(1).alias("n")).where("term <> ''")
    if candidates.count() > BROADCAST_ROWS:
        words = words.groupBy("term").agg(F.sum("n").alias("n"))  # the join then moves a row for each different word
    # Counts of the candidates, and of all other words together under null.
    counts = keep(words.join(join_side(candidates), F.col("term") == F.col("candidate"), "left")
                  .groupBy("candidate").agg(F.sum("n").alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 1
    kinds = near.groupBy("kind").agg((F.sum("near") / total).alias("share"))
    share = F.least(F.col("near") / F.col("n"), F.lit(1.0))
    disclosure = F.when(F.col("share") < 1, F.log(share / F.col("share")) / -F.log("share")).otherwise(0.0)
    return keep(near.where(F.col("values") >= least_values).join(counts, F.col("term") == F.col("candidate"))
                .join(F.broadcast(kinds), "kind").select("kind", "term", disclosure.alias("disclosure"))
                .where(F.col("disclosure") >= threshold))


def _words(text: Column) -> Column:
    """The different words of a text, in lower case."""
    return F.array_distinct(F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != ""))


def _lines(text: Column) -> Column:
    """The lines of a text that have any characters, long ones in parts."""
    return F.regexp_extract_all(text, F.lit(rf"[^\n]{{1,{_LINE}}}(?!\S)|[^\n]{{1,{_LINE}}}"), F.lit(0))


def accompanying_terms(docs: DataFrame, threshold: float = 0.75, least_texts: int = 5, text_column: str = "text",
                       spans: str = "spans") -> DataFrame:
    """Words (``term``) that disclose a certain ``value`` of a ``kind``, such as the name of an address's owner.

    ``disclosure`` is log(p(value | term) / p(value)) over -log p(value), with shares of all
    lines of the corpus that are not empty. Both must share at least ``least_texts`` different lines, so that
    copies of one line don't make a term.
    """
    text = F.col(text_column)
    lines = (docs.where(F.size(spans) > 0).select(F.explode(_lines(text)).alias("line")).where(F.col("line").rlike("[0-9@]"))
             .groupBy("line").agg(F.count("*").alias("copies")))
    value = F.transform("found", lambda s: F.struct(s["kind"].alias("kind"), F.lower(F.substr(
        F.col("line"), s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int"))).alias("value")))
    lines = keep(find_patterns(lines, "line", "found").where(F.size("found") > 0).select(
        "copies", F.array_distinct(value).alias("values"), _words(_rewritten(F.col("line"), F.col("found"), lambda kind: F.lit("\n"))).alias("terms")))
    values = keep(lines.select("copies", F.explode("values").alias("v")).groupBy("v.kind", "v.value")
                  .agg(F.sum("copies").alias("of_value"), F.count("*").alias("texts")).where(F.col("texts") >= least_texts).drop("texts"))
    pairs = (lines.select("copies", "terms", F.explode("values").alias("v")).select("copies", "terms", "v.*")
             .join(join_side(values), ["kind", "value"]).select("kind", "value", "of_value", "copies", F.explode("terms").alias("term"))
             .groupBy("kind", "value", "of_value", "term").agg(F.sum("copies").alias("both"), F.count("*").alias("texts"))
             .where(F.col("texts") >= least_texts))
    total = docs.agg(F.sum(F.size(_lines(text)).cast("bigint"))).first()[0] or 1
    share = F.col("of_value") / total
    disclosure = F.when(share < 1, F.log(F.col("both") / F.col("of_term") / share) / -F.log(share)).otherwise(0.0)
    # Lines with personal data alone show most terms to be too common; only the others are counted in all lines.
    near = lines.select("copies", F.explode("terms").alias("term")).groupBy("term").agg(F.sum("copies").alias("of_term"))
    pairs = keep(pairs.join(near, "term").where(disclosure >= threshold).drop("of_term"))
    candidates = keep(pairs.select(F.col("term").alias("candidate")).distinct())
    if candidates.isEmpty():
        return pairs.select("kind", "value", "term", F.lit(0.0).alias("disclosure"))
    # Counted before they are joined, so that the join sees each different word once.
    counts = (docs.select(F.explode(_lines(text)).alias("line")).select(F.explode(_words(F.col("line"))).alias("term"))
              .groupBy("term").agg(F.count("*").alias("of_term")).join(join_side(candidates), F.col("term") == F.col("candidate")))
    return keep(pairs.join(counts, "term").select("kind", "value", "term", disclosure.alias("disclosure"))
                .where(F.col("disclosure") >= threshold))


def find_personal_data(docs: DataFrame, threshold: float = 0.75, least_values: int = 5, text_column: str = "text",
                       least_texts: int = 5) -> DataFrame:
    """``docs`` with ``spans``: those of ``find_patterns``, then all words that disclose personal data (kind "term")."""
    found = find_patterns(docs, text_column)
    disclosing = keep(disclosing_terms(found, threshold, least_values, text_column).select("term").union(
        accompanying_terms(found, threshold, least_texts, text_column).select("term")).distinct())
    if disclosing.isEmpty():
        return found
    text = F.col(text_column)
    # Terms depend on the text alone, so equal texts share an entry.
    held = keep(found.select(F.md5(text).alias("digest"), F.explode(_words(text)).alias("term")).join(join_side(disclosing), "term")
                .groupBy("digest").agg(F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join(F.array_sort(F.collect_set("term")), "|"),
                                                F.lit(r")(?![\p{L}\p{N}])")).alias("pattern")))
    places = let(F.regexp_extract_all(text, F.col("pattern"), F.lit(0)), lambda matches: _located(TERM, text, matches, F.col("pattern")))
    terms = _apart(F.transform(places, lambda t: F.struct(t["kind"].alias("kind"), t["start"].alias("start"), t["end"].alias("end"))),
                   F.col("spans"))
    return (found.join(join_side(held), F.md5(text) == F.col("digest"), "left")
            .withColumn("spans", F.when(F.col("pattern").isNull(), F.col("spans")).otherwise(F.concat("spans", terms)))
            .drop("digest", "pattern"))


def _by_place(spans: Column) -> Column:
    return F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))


def _apart(terms: Column, spans: Column) -> Column:
    """The ``terms`` that overlap none of the ``spans``, by place."""
    least = F.lit(_LEAST).cast("bigint")

    def free(all_: Column) -> Column:
        reached = _running_max(F.transform(all_, lambda s: F.when(s["kind"] == TERM, least).otherwise(s["end"])))
        ahead = _running_max(F.transform(F.reverse(all_), lambda s: F.when(s["kind"] == TERM, least).otherwise(-s["start"])))
        marked = F.arrays_zip(all_.alias("span"), reached.alias("reached"), F.reverse(ahead).alias("ahead"))
        return F.transform(F.filter(marked, lambda m: (m["span"]["kind"] == TERM) & (m["reached"] <= m["span"]["start"])
                                    & (-m["ahead"] >= m["span"]["end"])),
                           lambda m: F.struct(m["span"]["kind"].alias("kind"), m["span"]["start"].alias("start"), m["span"]["end"].alias("end")))

    return let(_by_place(F.concat(terms, spans)), free)


def generalise(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind, such as "[email]"; of spans that overlap, the first one's."""
    return _rewritten(text, spans, lambda kind: F.concat(F.lit("["), kind, F.lit("]")))


def _rewritten(text: Column, spans: Column, written: Callable[[Column], Column]) -> Column:
    """``text`` with every span replaced by what ``written`` makes of its kind."""
    def changed(pieces: Column, sorted_: Column, reached: Column) -> Column:
        """``reached`` is where the spans before each one end."""
        def with_text_before(span: Column, i: Column) -> Column:
            at = F.get(reached, i)
            return F.when(span["start"] >= at, F.concat(part(pieces, at, span["start"]), written(span["kind"]))).otherwise("")

        return F.concat(F.array_join(F.transform(sorted_, with_text_before), ""),
                        part(pieces, F.element_at(reached, -1), F.length(text).cast("bigint")))

    def ends(sorted_: Column) -> Column:
        return F.concat(F.array(F.lit(0).cast("bigint")), _running_max(F.transform(sorted_, lambda s: s["end"])))

    rewritten = let(cut(text), lambda pieces: let(_by_place(spans), lambda sorted_: let(
        ends(sorted_), lambda reached: changed(pieces, sorted_, reached))))
    return F.when(F.size(spans) > 0, rewritten).otherwise(text)


def sanitise(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_column`` generalised; all other columns stay as they are."""
    packed = docs.select(F.struct("*").alias("document"), F.col(text_column).alias("text"))
    clean = find_personal_data(packed).withColumn("text", generalise(F.col("text"), F.col("spans")))
    return clean.select(F.col("document").withField(text_column, F.col("text")).alias("document")).select("document.*")
