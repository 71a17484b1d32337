"""Find secrets in text, and link the parts of credentials that only mean something together.

Three kinds of span are reported wherever they occur:

- ``assign``: a name such as ``password`` or ``api_key`` with a value of 8 or more characters;
- ``access``: an access identifier, ``AKIA`` and more, 16 or more characters long;
- ``hex``: a run of 32 or more lower-case hexadecimal digits.

Two kinds are weak: plenty of harmless text looks like them.

- ``opaque``: a run of 40 or more letters, digits, ``+`` and ``/`` that has both cases and a digit;
- ``endpoint``: a URL or a host given by name (``host=``, ``endpoint:``).

A weak span is reported only when a complementary part lies within ``SCOPE``
characters of it: an opaque run needs an access identifier, and an endpoint needs
a secret: an assignment or an access identifier.
The parts are joined on cells of that width, and spans of a kind do not overlap, so
a part meets a bounded number of others however dense the text is.

Positions are in code points, the end is exclusive.  NULL and empty texts have no
spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.shared import written

SCOPE = 400
RUN = 128
KINDS = ("assign", "access", "hex", "opaque", "endpoint")
BASE_KINDS = KINDS[:3]
# A weak kind, and the kinds of which one must be near it.
COMPLEMENTS = {"opaque": ("access",), "endpoint": ("assign", "access")}

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"(?<![0-9a-f])[0-9a-f]{32,}",
    "opaque": r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40,}",
    "endpoint": r"""(?i)https?://[^\s"'<>]{4,}|(?:host|endpoint)["']?\x20*[:=]\x20*["']?[a-z0-9.-]{4,}""",
}
_SPANS = "array<struct<start:int,end:int,kind:string>>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _spans(text: Column, kind: str) -> Column:
    """Array of ``(start, end, kind)``, from the lengths of the matches and of the text between them."""
    pattern = PATTERNS[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    if kind == "assign":  # short values do not count, and still use up their text
        counts = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(2)), lambda v: F.char_length(v) >= 8)
    elif kind == "opaque":
        counts = F.transform(found, lambda m: m.rlike("[0-9]") & m.rlike("[A-Z]") & m.rlike("[a-z]"))
    else:
        counts = F.transform(found, lambda m: F.lit(True))
    pieces = F.arrays_zip(
        F.transform(found, F.char_length).alias("length"), counts.alias("counts"),
        F.slice(F.transform(F.split(text, pattern, -1), F.char_length), 1, F.size(found)).alias("gap"))
    # Each step of a fold copies what it has gathered, so matches are taken in runs, each from its own start.
    def in_runs(found: Column) -> Column:
        first = F.sequence(F.lit(1), F.greatest(F.size(found), F.lit(1)), F.lit(RUN))
        return _once(found, lambda f: F.transform(first, lambda i: F.slice(f, i, F.lit(RUN))))

    def step(state: Column, piece: Column) -> Column:
        first = state["at"] + piece["gap"]
        last = first + piece["length"]
        span = F.struct(first.alias("start"), last.alias("end"), F.lit(kind).alias("kind"))
        return F.struct(last.alias("at"), F.when(piece["counts"], F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    def placed(runs: Column, lengths: Column) -> Column:
        total = lambda n: F.aggregate(F.slice(lengths, 1, n), F.lit(0), lambda a, b: a + b)
        return F.flatten(F.transform(runs, lambda run, i: F.aggregate(
            run, F.struct(total(i).alias("at"), F.array().cast(_SPANS).alias("spans")), step, lambda state: state["spans"])))

    length = lambda run: F.aggregate(run, F.lit(0), lambda at, piece: at + piece["gap"] + piece["length"])
    spans = _once(in_runs(pieces), lambda runs: _once(F.transform(runs, length), lambda lengths: placed(runs, lengths)))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(_SPANS))


def in_order(spans: Column) -> Column:
    """Spans by start, then in the order of ``KINDS``."""
    names = F.array(*map(F.lit, KINDS))
    keyed = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(names, s["kind"]).alias("rank"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda k: k["span"])


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _linked(found: DataFrame) -> DataFrame:
    """The weak spans of each text (``id``, ``mark``) that have a complementary part near them."""
    def parts(spans: str, reach: int) -> DataFrame:
        return found.where(F.size("weak") > 0).select("id", "mark", F.inline(spans)).withColumn(
            "cell", F.explode(F.sequence(F.floor((F.col("start") - reach) / SCOPE), F.floor((F.col("end") + reach) / SCOPE))))

    suits = " OR ".join(
        f"(w.kind = '{weak}' AND p.kind IN ({', '.join(map(repr, kinds))}))" for weak, kinds in COMPLEMENTS.items())
    near = (parts("weak", 0).alias("w").join(
        parts("base", SCOPE).alias("p"),
        F.expr(f"w.id <=> p.id AND w.mark = p.mark AND w.cell = p.cell AND ({suits})"
               f" AND p.start <= w.end + {SCOPE} AND p.end >= w.start - {SCOPE}"), "left_semi"))
    return near.select("id", "mark", F.struct("start", "end", "kind").alias("span")).distinct().groupBy(
        "id", "mark").agg(F.collect_list("span").alias("linked"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``base`` (spans that stand alone) and ``spans`` (with linked weak ones)."""
    text = F.col("body")
    bodies = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    found = written(bodies.select(
        "id", F.xxhash64("body").alias("mark"),
        F.concat(*[_spans(text, kind) for kind in BASE_KINDS]).alias("base"),
        F.concat(*[_spans(text, kind) for kind in COMPLEMENTS]).alias("weak")), "secret-spans")
    linked = _linked(found)
    return found.alias("f").join(linked.alias("l"), F.expr("f.id <=> l.id AND f.mark = l.mark"), "left").select(
        F.col("f.id").alias(id_col), in_order(F.col("base")).alias("base"),
        in_order(F.concat("base", F.coalesce("linked", F.array().cast(_SPANS)))).alias("spans"))
