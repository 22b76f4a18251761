"""Personal data in texts: strict patterns, and boosted trees for what they miss.

Strict patterns with checks (octets, card check digits, digit counts) give spans
that always count. Besides, loose generators propose address-like stretches and
every part of a run of numbers that may be a number of its own, so proposals
overlap. Gradient-boosted trees judge them by format and context. They learn from
strict spans that are rewritten (without sign or separators, or beside another
number), as what these are is known. The trees become one SQL expression, so
texts are read once and never leave the scan.

A text may hold very many spans. Sums and searches over them go by groups, and
what lies at a place is read from a page of the text, so that time grows with the
length of a text and not with its square.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aguacero.session import cut_lineage, join_small

KINDS = ("email", "ip", "card", "phone")
LOCAL = r"[A-Za-z0-9._%+-]"
# possessive and anchored at the start of a run, which finds the same spans in linear time
STRICT = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
SIGN = {"email": "@", "phone": "+"}
# loose generators: addresses, and the places where a number may begin, each with the next 20 digits at most
AT = r"(?:@|\(at\)|\[at\])"
ADDRESS = rf"(?<!{LOCAL}){LOCAL}++ ?{AT} ?[A-Za-z0-9-]++(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]++)*+"
NEXT = r"(?:[ ().-]*+[0-9])"
NUMBER = rf"(?<![0-9+])(?=(\+?[0-9]{NEXT}{{3,19}}))"
# what may end there: after four groups, or with any group that gives a fitting count of digits
ENDS = {"ip": [r"^[0-9]++(?:[ ().-]++[0-9]++){3}"],
        "card": [rf"^[0-9]{NEXT}{{{n - 1}}}(?![0-9])" for n in range(14, 20)],
        "phone": [rf"^\+?[0-9]{NEXT}{{{n - 1}}}(?![0-9])" for n in range(10, 16)]}
HINTS = {"email": "mail|contact|write", "ip": "host|server|addr|ip", "card": "card|visa|credit|pay",
         "phone": "phone|tel|call|fax|mobile"}
GROUP = 256
CONTEXT_PAGE, CLEAN_PAGE = 512, 8192
SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"
PROPOSALS = "array<struct<start:int,rank:int,kind:string,end:int,passes:boolean,x:array<double>>>"


def _digits(m: Column) -> Column:
    return F.regexp_replace(m, F.lit("[^0-9]"), F.lit(""))


def _octets(m: Column) -> Column:
    """All dotted parts are at most 255, leading zeros or not."""
    def small(part):
        plain = F.ltrim(part, F.lit("0"))
        return (F.length(plain) < 3) | ((F.length(plain) == 3) & (plain <= "255"))
    return F.forall(F.split(m, "[.]"), small)


def _luhn(m: Column) -> Column:
    """14 to 19 digits whose check digit is right: every second digit from the end counts double, less 9 from 10 on."""
    digits = _digits(m)

    def add(total, i):
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))
    right = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0
    return F.when(F.length(digits).between(14, 19), right).otherwise(False)


CHECKS = {"email": lambda m: F.lit(True), "ip": _octets, "card": _luhn,
          "phone": lambda m: F.length(_digits(m)).between(10, 15)}


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once even where ``use`` needs it for every element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _grouped(items: Column) -> Column:
    """An array cut into arrays of ``GROUP`` elements; an empty one gives one empty group."""
    last = F.floor(F.greatest(F.size(items) - 1, F.lit(0)) / GROUP).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(items, k * GROUP + 1, F.lit(GROUP)))


def _running(steps: Column) -> Column:
    """The sum of the ``steps`` up to each one, itself included."""
    def sums(numbers):
        return F.aggregate(numbers, F.array(F.lit(0)), lambda done, n: F.array_append(done, F.element_at(done, -1) + n))

    def join(groups):
        ahead = sums(F.transform(groups, lambda g: F.element_at(g, -1)))
        return _with(ahead, lambda ahead: F.flatten(F.transform(
            groups, lambda g, k: F.transform(F.slice(g, F.lit(2), F.lit(GROUP)), lambda n: n + F.get(ahead, k)))))
    return _with(steps, lambda steps: _with(F.transform(_grouped(steps), sums), join))


def _pages(size: int) -> Column:
    return F.regexp_extract_all("text", F.lit(f"(?s).{{1,{size}}}"), F.lit(0))


def _near(pages: Column, start: Column, length: Column) -> Column:
    """Up to ``CONTEXT_PAGE`` code points of the text from ``start``."""
    page = F.floor(start / CONTEXT_PAGE).cast("int")
    both = F.concat(*(F.coalesce(F.get(pages, page + i), F.lit("")) for i in range(2)))
    return F.substring(both, start % CONTEXT_PAGE + 1, length)


def _matches(pattern: str) -> Column:
    """Start (code points) and text ``m`` of all matches of a pattern in ``text``."""
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    between = F.transform(F.split("text", pattern, -1), F.length)

    def place(found):
        steps = F.zip_with(between, F.concat(F.array(F.lit(0)), F.transform(found, F.length)), lambda gap, own: gap + own)
        return _with(_running(steps), lambda starts: F.transform(
            found, lambda m, i: F.struct(F.get(starts, i).alias("start"), m.alias("m"))))
    return _with(found, place)


def _found(pattern: str, possible: Column) -> Column:
    return F.when(possible, _matches(pattern)).otherwise(F.array().cast("array<struct<start:int,m:string>>"))


def _strict(kind: str) -> Column:
    possible = F.contains("text", F.lit(SIGN[kind])) if kind in SIGN else F.rlike("text", F.lit("[0-9][0-9 .-]{5}"))
    valid = F.filter(_found(STRICT[kind], possible), lambda s: CHECKS[kind](s["m"]))
    return F.transform(valid, lambda s: F.struct(
        s["start"], F.lit(KINDS.index(kind)), F.lit(kind), s["start"] + F.length(s["m"]))).cast(SPANS)


def strict_spans() -> Column:
    """Checked spans of all kinds in ``text``, by start, then kind."""
    return F.sort_array(F.concat(*map(_strict, KINDS)))


def _features(s: Column, rank: int, kind: str, pages: Column) -> Column:
    """Format of a proposal and its context; not whether its checks hold."""
    m, after = s["m"], s["start"] + F.length(s["m"])
    before = _near(pages, F.greatest(s["start"] - 24, F.lit(0)), F.least(s["start"], F.lit(24)))
    return F.array(*(f.cast("double") for f in (
        F.lit(rank), F.length(_digits(m)), F.length(m), F.regexp_count(m, F.lit("[.]")), F.regexp_count(m, F.lit("[ -]")),
        F.startswith(m, F.lit("+")), F.regexp_count(m, F.lit("[0-9]+")), F.length(F.regexp_extract(m, "[0-9]*$", 0)), F.coalesce(F.try_to_number(F.substring(_digits(m), 1, 1), F.lit("9")), F.lit(-1)),
        F.rlike(F.lower(before), F.lit(HINTS[kind])), F.rlike(before, F.lit("[A-Za-z0-9]$")),
        F.rlike(_near(pages, after, F.lit(1)), F.lit("[A-Za-z0-9]")))))


def _numbers() -> Column:
    """Start and text ``m`` of what follows each place in ``text`` where a number may begin."""
    found = F.regexp_extract_all("text", F.lit(NUMBER), F.lit(1))
    # the line feed in front keeps a number at the very start from being passed over
    steps = F.transform(F.split(F.concat(F.lit("\n"), "text"), NUMBER, -1), F.length)
    return _with(found, lambda found: _with(_running(steps), lambda ends: F.transform(
        found, lambda m, i: F.struct((F.get(ends, i) - 1).alias("start"), m.alias("m")))))


def _as_kind(found: Column, kind: str, pages: Column) -> Column:
    rank = KINDS.index(kind)
    return F.transform(found, lambda s: F.struct(
        s["start"], F.lit(rank), F.lit(kind), s["start"] + F.length(s["m"]), CHECKS[kind](s["m"]), _features(s, rank, kind, pages))).cast(PROPOSALS)


def proposals() -> Column:
    """All that might be of a kind in ``text``, with whether the kind's check holds and features ``x``; they may overlap."""
    def parts(numbers, kind, pages):
        def ending(s):
            ends = F.array(*(F.regexp_extract(s["m"], end, 0) for end in ENDS[kind]))
            return F.transform(F.filter(ends, lambda m: m != ""), lambda m: F.struct(s["start"].alias("start"), m.alias("m")))
        return _as_kind(F.flatten(F.transform(numbers, ending)), kind, pages)

    none = F.array().cast("array<struct<start:int,m:string>>")
    has_number, has_address = F.rlike("text", F.lit("[0-9][0-9 ().-]{5}")), F.rlike("text", F.lit(AT))
    numbers = F.when(has_number, _numbers()).otherwise(none)
    addresses = _found(ADDRESS, has_address)
    found = _with(_pages(CONTEXT_PAGE), lambda pages: _with(numbers, lambda numbers: F.concat(
        _as_kind(addresses, "email", pages), *(parts(numbers, kind, pages) for kind in ENDS))))
    return F.when(has_number | has_address, found).otherwise(F.array().cast(PROPOSALS))


def _apart(proposed: Column, spans: Column, same_kind: bool) -> Column:
    """Those ``proposed`` that overlap none of the ``spans`` (by start), or none of their own kind."""
    def meets(p, s):
        return (s["start"] < p["end"]) & (p["start"] < s["end"])

    groups = F.transform(_grouped(spans), lambda g: F.struct(
        F.get(g, F.lit(0))["start"].alias("start"), F.array_max(F.transform(g, lambda s: s["end"])).alias("end"), g.alias("spans")))
    return _with(groups, lambda groups: F.filter(proposed, lambda p: ~F.exists(groups, lambda g: meets(p, g) & F.exists(
        g["spans"], lambda s: meets(p, s) & (s["kind"] == p["kind"]) if same_kind else meets(p, s)))))


@dataclass(frozen=True)
class Model:
    """Boosted trees, each a leaf's value or (feature, limit, tree up to it, tree above), and the least sums to accept.

    ``limits`` has two for each kind: for what passes the kind's check, and for what fails it.
    """

    trees: tuple = ()
    limits: tuple[tuple[float, float], ...] = ((float("inf"), float("inf")),) * len(KINDS)

    def accepts(self, p: Column) -> Column:
        passing, failing = (F.get(F.array(*map(F.lit, side)), p["rank"]) for side in zip(*self.limits, strict=True))
        return self.score(p["x"]) >= F.when(p["passes"], passing).otherwise(failing)

    def score(self, x: Column) -> Column:
        def value(tree) -> Column:
            if not isinstance(tree, tuple):
                return F.lit(float(tree))
            feature, limit, low, high = tree
            return F.when(F.get(x, F.lit(feature)) <= limit, value(low)).otherwise(value(high))
        return sum((value(t) for t in self.trees), F.lit(0.0))


def _tree(node, weight: float):
    if node.subtreeDepth() == 0:
        return node.prediction() * weight
    split = node.split()
    return split.featureIndex(), split.threshold(), _tree(node.leftChild(), weight), _tree(node.rightChild(), weight)


def _rewritten(known: DataFrame) -> DataFrame:
    """Proposals in short texts around strict spans, as they are (``form`` 0) and rewritten; right if they are the span."""
    m, kind = F.col("m"), F.col("kind")
    bare = (F.when(kind == "email", F.replace(m, F.lit("@"), F.lit(" (at) "))).when(kind == "phone", F.ltrim(m, F.lit("+")))
            .when(kind == "card", _digits(m)).otherwise(m))
    draw = F.xxhash64("doc_id", "start")
    digits = F.lpad(F.pmod(draw, F.lit(10**12)).cast("string"), 12, "0")
    other = (F.when(F.pmod(F.shiftright(draw, 40), F.lit(2)) == 0, F.regexp_replace(digits, "([0-9]{3})(?=[0-9])", "$1."))
             .otherwise(F.substring(digits, F.lit(1), F.pmod(draw, F.lit(12)).cast("int") + 1)))
    none, gap = F.lit(""), F.lit(" ")
    forms = [(none, m, none), (none, bare, none), (none, m, F.concat(gap, other)), (F.concat(other, gap), m, none)]
    texts = F.array(*(F.struct(F.lit(i).alias("form"), F.concat("before", a).alias("ahead"), b.alias("own"), F.concat(c, "after").alias("behind"))
                      for i, (a, b, c) in enumerate(forms)))
    placed = known.select("doc_id", "start", "kind", F.explode(texts).alias("t")).select(
        "doc_id", F.col("start").alias("at"), "kind", "t.form", F.length("t.ahead").alias("first"), (F.length("t.ahead") + F.length("t.own")).alias("last"),
        F.concat("t.ahead", "t.own", "t.behind").alias("text"))
    # an address may take in a word after it
    whole = F.expr("p.kind = kind and if(kind = 'email', p.start <= first and p.end >= last, p.start = first and p.end = last)")
    return (placed.select("*", F.explode(proposals()).alias("p")).where("p.start < last and first < p.end")
            .select("doc_id", "at", "form", "p", whole.cast("double").alias("label")))


def _unmatched(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Proposals apart from all strict spans: cards and ip addresses are right if they pass their check, others wrong.

    What looks like a strict phone number or address but for its sign may well be
    one. It is left out, as are signed numbers.
    """
    shape = F.regexp_replace(F.ltrim("m", F.lit("+")), "[0-9]", "9").alias("shape")
    shapes = known.where("kind = 'phone'").select(shape).distinct()
    plain = F.regexp_replace(F.regexp_replace(F.regexp_replace("m", AT, "@"), r"\(dot\)|\[dot\]", "."), " ", "")
    open_ = ((F.col("p.kind") == "phone") & F.startswith("m", F.lit("+"))) | ((F.col("p.kind") == "email") & F.rlike(plain, F.lit(STRICT["email"])))
    right = F.col("p.passes") & ((F.col("p.kind") == "card") | (F.col("p.kind") == "ip") & F.rlike("m", F.lit(f"^{STRICT['ip']}$")))
    return (docs.select("doc_id", "text", strict_spans().alias("strict"), proposals().alias("proposed"))
            .select("doc_id", "text", F.explode(_apart(F.col("proposed"), F.col("strict"), same_kind=False)).alias("p"))
            .select("doc_id", "p", F.substring("text", F.col("p.start") + 1, F.col("p.end") - F.col("p.start")).alias("m"))
            .where(~open_).withColumn("shape", F.when(F.col("p.kind") == "phone", shape))
            .transform(join_small, shapes, "shape", "left_anti")
            .select("doc_id", F.col("p.start").alias("at"), F.lit(0).alias("form"), "p", right.cast("double").alias("label")))


def _least(levels: list[tuple[float, int, float]], precision: float) -> float:
    """The least score from which on enough are right, and at which most are, of (score, count, right ones) by falling score."""
    limit, n, right = float("inf"), 0, 0.0
    for score, more, good in levels:
        n, right = n + more, right + good
        if more and right >= precision * n and 2 * good >= more:
            limit = score - 0.005
    return limit


def split_bins(rows: int) -> int:
    """So many bins that Spark looks for split values in all rows: with fewer than their root, it draws a sample above 10,000."""
    return 32 if rows <= 10_000 else math.isqrt(rows - 1) + 1


def train(docs: DataFrame, precision: float = 0.95, trees: int = 12, depth: int = 3) -> Model:
    """Fit on the proposals in all documents; those with equal features are one row that weighs as many.

    The trees see neither whether a check holds nor which pattern matched. A third
    of the proposals is kept out of training, and sets two limits for each kind:
    from them on, at least ``precision`` of the proposals that pass the kind's check
    are right, and of all proposals as they stand in the texts. The second limit is
    for those that fail the check: they count where nearly all of their format pass.
    Scores are sums of ``trees`` small values in hundredths, so there are few of them.
    If all proposals are of one class, nothing is accepted.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = cut_lineage(texts.select("doc_id", "text", F.explode(strict_spans()).alias("s")).select(
        "doc_id", "s.start", "s.kind", F.substring("text", F.col("s.start") + 1, F.col("s.end") - F.col("s.start")).alias("m"),
        F.substring("text", F.greatest(F.col("s.start") - 23, F.lit(1)), F.least("s.start", F.lit(24))).alias("before"),
        F.substring("text", F.col("s.end") + 1, F.lit(24)).alias("after")))
    judged = cut_lineage(_rewritten(known).union(_unmatched(texts, known)).groupBy(
        (F.col("form") == 0).alias("found"), "label", "p.rank", "p.passes", "p.x", (F.pmod(F.xxhash64("doc_id", "at"), F.lit(3)) == 0).alias("kept_out"))
        .agg(F.count("*").alias("n")))
    seen = (judged.where("not kept_out").groupBy("x", "label").agg(F.sum("n").cast("double").alias("n")).orderBy("x", "label")
            .select(array_to_vector("x").alias("features"), "label", "n").coalesce(4))
    of_class = [r["count"] for r in seen.groupBy("label").count().collect()]
    if len(of_class) < 2:
        return Model()
    fitted = GBTClassifier(maxIter=trees, maxDepth=depth, maxBins=split_bins(sum(of_class)), seed=1, weightCol="n").fit(seen)
    grown = tuple(_tree(t._java_obj.rootNode(), w) for t, w in zip(fitted.trees, fitted.treeWeights, strict=True))
    def total(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    right = F.col("label") == 1
    levels = (judged.where("kept_out").select("*", F.round(Model(grown).score(F.col("x")), 2).alias("score")).groupBy("rank", "score")
              .agg(total(F.col("passes")).alias("passing"), total(F.col("passes") & right).alias("passing_right"),
                   total(F.col("found")).alias("found"), total(F.col("found") & right).alias("found_right"))
              .orderBy(F.desc("score")).collect())
    return Model(grown, tuple((_least([(r.score, r.passing, r.passing_right) for r in levels if r["rank"] == k], precision),
                               _least([(r.score, r.found, r.found_right) for r in levels if r["rank"] == k], precision)) for k in range(len(KINDS))))


def find_personal_data(docs: DataFrame, model: Model) -> DataFrame:
    """``row`` (all columns), ``text``, the ``strict`` spans and all accepted ``spans`` of every document.

    Spans have start and end (code points, end exclusive) and kind, and come by
    start, then kind. Null and empty texts have none. The model only adds spans
    where no strict one of the same kind is.
    """
    found = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text")).select(
        "row", "text", strict_spans().alias("strict"), (proposals() if model.trees else F.array().cast(PROPOSALS)).alias("proposed"))
    added = _apart(F.filter("proposed", model.accepts), F.col("strict"), same_kind=True)
    plain = F.transform(added, lambda p: F.struct(*(p[c].alias(c) for c in ("start", "rank", "kind", "end")))).cast(SPANS)
    return found.select("row", "text", "strict", F.sort_array(F.concat("strict", plain)).alias("spans"))


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def report_personal_data(docs: DataFrame, model: Model) -> DataFrame:
    """Per document: doc_id, strict spans by kind (n_email ...), a digest of them, and all spans as ``kind:start:end``."""
    def count(kind):
        return F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_personal_data(docs, model).select(
        F.col("row.doc_id").cast("long").alias("doc_id"), *map(count, KINDS), F.sha2(_listed("strict"), 256).alias("base_sha256"),
        _listed("spans").alias("spans"))


def redact(docs: DataFrame, model: Model) -> DataFrame:
    """The documents with every span replaced by its kind, such as ``[EMAIL]``; all columns stay.

    Of overlapping spans, the first names the gap and all of them go. ``n_chars``,
    if there is such a column, is the new length of a text that changed. Texts
    without spans, null ones included, stay as they are.
    """
    def clean_page(page, k):
        first = k * CLEAN_PAGE

        def cut(done, s):
            new = s["start"] >= done["at"]  # a span from an earlier page is named there
            kept = F.substring(page, done["at"] - first + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
            return F.struct(F.when(new, F.concat(done["out"], kept, F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise(done["out"]).alias("out"),
                            F.greatest(done["at"], s["end"]).alias("at"))
        own = F.filter("spans", lambda s: (s["start"] < first + CLEAN_PAGE) & (s["end"] > first))
        return F.aggregate(own, F.struct(F.lit("").alias("out"), first.alias("at")), cut,
                           lambda done: F.concat(done["out"], F.substring(page, done["at"] - first + 1, F.lit(CLEAN_PAGE))))

    clean = F.array_join(F.transform(_pages(CLEAN_PAGE), clean_page), "")
    changed = F.size("spans") > 0
    found = find_personal_data(docs, model).select("row", changed.alias("changed"), F.when(changed, clean).otherwise(F.col("row.text")).alias("clean"))
    new = {"text": F.col("clean"), "n_chars": F.when(F.col("changed"), F.length("clean")).otherwise(F.col("row.n_chars")) if "n_chars" in docs.columns else None}
    return found.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
