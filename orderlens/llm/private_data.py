"""Personal data and credentials: e-mail and IP addresses, card and phone numbers, keys and passwords.

Fixed formats with their checks (number ranges, check digits, lengths) are always reported.  Beyond
them, loose patterns propose overlapping candidates of every kind: local phone numbers, spelled-out
addresses, mistyped card numbers, and for credentials any long run of letters mixed with digits.  A
credential is confirmed by a known beginning or by the name it is assigned to.  Boosted trees score each candidate by its format and context.
Every confirmed span is rewritten into a loose form where it stands: no plus, spelled-out signs, a
wrong digit.  The trees learn these against the other numbers and words of the texts, and against
dates and long numbers put in the place of confirmed spans.  For each kind the threshold is
calibrated so that at least ``precision`` of these examples above it are rewritten spans.  Candidates
that their context names, that spell out an at sign, or that have digits scattered among letters may be
personal data that nothing confirms; they are no examples of other text.  Of overlapping candidates the best stays.

Only built-in functions and MLlib are used.  Null text: an empty one.  The trees are fitted on at
most ``max_candidates`` examples, chosen by a hash; without both classes nothing is added.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import stored

FIXED = ["email", "ip", "card", "phone"]
KINDS = [*FIXED, "secret"]

# A match can only begin where the previous one ended or where its first run of characters does;
# saying so keeps the search linear in very long words.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE_NUMBER = r"(?<![0-9A-Za-z.])[(+]?[0-9][0-9\x20()./-]{6,30}[0-9](?![0-9A-Za-z])"
LOOSE_EMAIL = (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]{1,64}"
               r"(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[A-Za-z0-9-]{1,64}){1,8}")
SECRET_NAMES = "password|passwd|token|secret|key"
NAMED_SECRET = rf"(?<![A-Za-z0-9])AKIA[0-9A-Z]{{16}}|(?<=(?:{SECRET_NAMES})\x20?[=:]\x20?\"?)[A-Za-z0-9+/_-]{{12,200}}"
LOOSE_SECRET = (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]{0,200}[0-9])(?=[0-9+/_-]{0,200}[A-Za-z])[A-Za-z0-9+/_-]{16,200}+(?![A-Za-z0-9+/_-])")
# Groups of digits from which a run of letters and digits looks random.
SCATTERED = 5
MARK = "\x01"
CONTEXT = 24
FEATURES = ["kind_at", "digits", "length", "signs", "groups", "longest", "plus", "labelled", "word_before", "check_digit", "low_parts"]


def _spans(text: Column, pattern: str, sign: str | None = None) -> Column:
    """``start`` and ``end`` (code points) and ``value`` of every match, left to right.

    Texts without ``sign``, which every match has, are passed over."""
    parts = F.split(F.regexp_replace(F.translate(text, MARK, "\x02"), f"({pattern})", f"{MARK}$1{MARK}"), MARK)
    empty = F.array().cast("array<struct<start: int, end: int, value: string>>")
    state = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), empty.alias("found"))

    def add(state: Column, part: Column) -> Column:
        end = state["at"] + F.length(part)
        span = F.struct(state["at"].alias("start"), end.alias("end"), part.alias("value"))
        return F.struct(end.alias("at"), (~state["inside"]).alias("inside"),
                        F.when(state["inside"], F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    spans = F.aggregate(parts, state, add, lambda s: s["found"])
    return F.when(F.contains(text, F.lit(sign)), spans).otherwise(empty) if sign else spans


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    n = F.length(_digits(value))
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))) <= 3) & F.forall(
            F.split(value, r"\."), lambda p: F.coalesce(p.try_cast("decimal(38,0)") <= 255, F.regexp_like(p, F.lit("^0*$"))))
    if kind == "card":
        return n.between(12, 19) & F.call_function("luhn_check", _digits(value))
    return n.between(9, 15) if kind == "phone" else F.lit(True)


def _of_kind(text: Column, at: int) -> Column:
    kind = FIXED[at]
    spans = _spans(text, FORMATS[kind], {"email": "@", "phone": "+"}.get(kind))
    return F.transform(F.filter(spans, lambda s: _valid(kind, s["value"])),
                       lambda s: F.struct(s["start"].alias("start"), F.lit(at).alias("kind_at"), s["end"].alias("end")))


def fixed_formats(text: Column) -> Column:
    """Sorted spans (start, kind_at, end) of all fixed formats that pass their checks."""
    return F.array_sort(F.concat(*(_of_kind(text, at) for at in range(len(FIXED)))))


def _named_secrets(text: Column) -> Column:
    return F.transform(_spans(text, NAMED_SECRET), lambda s: F.struct(s["start"].alias("start"), F.lit(len(FIXED)).alias("kind_at"), s["end"].alias("end")))


def _candidates(text: Column) -> Column:
    """Loose spans of every kind they could be, with the text around them."""
    def around(spans: Column, at: int) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit(at).alias("kind_at"), s["end"].alias("end"), s["value"].alias("value"),
            F.substring(text, F.greatest(s["start"] - CONTEXT + 1, F.lit(1)), F.least(s["start"], F.lit(CONTEXT))).alias("before")))

    numbers = _spans(text, LOOSE_NUMBER)
    return F.concat(around(_spans(text, LOOSE_EMAIL), 0), *(around(numbers, at) for at in (1, 2, 3)), around(_spans(text, LOOSE_SECRET), 4))


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _described(found: DataFrame) -> DataFrame:
    """A row of features for each candidate; ``confirmed`` if a sure span of its kind overlaps it, ``taken`` if a
    fixed format of any kind does."""
    c = F.col("candidate")
    digits, groups = _digits(c["value"]), F.split(c["value"], "[^0-9]+")
    words = {0: "mail|contact", 1: "ip|host|server|address", 2: "card|visa|credit|pay", 3: "tel|phone|call|fax|mobile", 4: "key|token|secret|pass"}
    labelled = reduce(lambda rest, k: F.when(c["kind_at"] == k, F.regexp_like(F.lower(c["before"]), F.lit(words[k]))).otherwise(rest), words, F.lit(False))
    values = [c["kind_at"], F.length(digits), F.length(c["value"]), F.length(F.regexp_replace(c["value"], "[0-9A-Za-z]", "")), F.size(groups),
              F.array_max(F.transform(groups, lambda g: F.length(g))), c["value"].startswith("+"), labelled, F.regexp_like(c["before"], F.lit(r"[A-Za-z]\x20?$")),
              F.coalesce(F.call_function("luhn_check", digits), F.lit(False)), F.forall(groups, lambda g: F.coalesce(g.try_cast("int") <= 255, F.lit(False)))]
    return (found.select("doc_id", "text_hash", "base", "sure", F.explode("loose").alias("candidate"))
            .select("doc_id", "text_hash", F.struct("candidate.start", "candidate.kind_at", "candidate.end").alias("span"),
                    F.exists("base", lambda b: _overlap(b, c)).alias("taken"),
                    F.regexp_like(c["value"], F.lit(r"[(\[]at[)\]]")).alias("spelled"),
                    F.exists("sure", lambda b: _overlap(b, c) & (b["kind_at"] == c["kind_at"])).cast("double").alias("confirmed"),
                    *(v.cast("double").alias(n) for n, v in zip(FEATURES, values, strict=True))))


def _shown(text: Column, spans: Column) -> Column:
    """The text of each span, and what stands before and after it."""
    return F.transform(spans, lambda s: F.struct(
        s["kind_at"].alias("kind_at"), F.substring(text, s["start"] + 1, s["end"] - s["start"]).alias("value"),
        F.substring(text, F.greatest(s["start"] - CONTEXT + 1, F.lit(1)), F.least(s["start"], F.lit(CONTEXT))).alias("before"),
        F.substring(text, s["end"] + 1, F.lit(CONTEXT)).alias("after")))


def _rewritten(found: DataFrame) -> DataFrame:
    """Candidates where a loose form of a confirmed span, or a date or long number, takes its place."""
    value, kind, chance = F.col("shown.value"), F.col("shown.kind_at"), F.xxhash64("doc_id", "shown")
    loose = (F.when(kind == 0, F.regexp_replace(F.regexp_replace(value, r"\.(?=[^@]*$)", " (dot) "), "@", " (at) "))
             .when(kind == 1, F.translate(value, ".", "-"))
             .when(kind == 2, F.concat(F.expr("left(shown.value, length(shown.value) - 1)"), F.translate(F.right(value, F.lit(1)), "0123456789", "1234567890")))
             .when(kind == 3, F.substring(value, 2, 1000)).otherwise(value))
    date = F.date_add(F.lit("2000-01-01").cast("date"), F.pmod(chance, F.lit(9000)).cast("int")).cast("string")
    number = F.rpad(F.translate(chance.cast("string"), "-", ""), 24, "7")
    # In the place of a credential: a long name with a year, like that of a file.
    name = F.concat(F.translate(number, "0123456789", "aeiorstnlm"), F.lit("-"), F.year(date))
    other = F.when(kind == 4, name).when(chance % 2 == 0, date).otherwise(number)
    # The names of credentials go, so that their own looks are learnt.
    before = F.regexp_replace("shown.before", rf"(?:{SECRET_NAMES})\x20?[=:]\x20?\"?$", "")
    placed = (found.select("doc_id", "text_hash", F.explode("shown").alias("shown"))
              .select("doc_id", "text_hash", "shown", before.alias("before"), F.explode(F.array(F.struct(F.lit(True).alias("right"), loose.alias("value")),
                                                                       F.struct(F.lit(False).alias("right"), other.alias("value")))).alias("new")))
    start = F.length("before")
    span = F.struct(start.alias("start"), F.col("shown.kind_at").alias("kind_at"), (start + F.length("new.value")).alias("end"))
    text = F.concat("before", "new.value", "shown.after")
    right = F.filter(F.array(span), lambda s: F.col("new.right"))
    return _described(placed.select("doc_id", "text_hash", right.alias("base"), right.alias("sure"),
                                    F.filter(_candidates(text), lambda c: _overlap(c, span)).alias("loose")))


def _chosen(found: DataFrame, precision: float, max_candidates: int) -> DataFrame | None:
    """Candidates outside the fixed formats that score above their kind's threshold."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    described, rewritten = _described(found), stored(_rewritten(found), "pii-rewritten")
    scattered = (F.col("kind_at") == 4) & (F.col("groups") >= SCATTERED) & (F.col("confirmed") == 0)
    other = ~F.col("taken") & (F.col("labelled") == 0) & ~F.col("spelled") & ~scattered
    examples = rewritten.union(described.where(other))
    order = F.xxhash64("doc_id", "span")
    right, wrong = (examples.where(F.col("confirmed") == label).orderBy(order).limit(max_candidates // 2) for label in (1, 0))
    sample = stored(right.union(wrong).coalesce(1), "pii-sample")
    if sample.select("confirmed").distinct().count() < 2:
        return None
    trees = GBTClassifier(featuresCol="features", labelCol="confirmed", maxIter=10, maxDepth=4, seed=5).fit(assembler.transform(sample))

    def score(rows: DataFrame) -> DataFrame:
        return trees.transform(assembler.transform(rows)).select(
            "doc_id", "text_hash", "span", "taken", "confirmed", "kind_at", other.alias("other"), vector_to_array("probability")[1].alias("score"))

    scored = stored(score(described), "pii-scores")
    # Precision at and above each hundredth of the score, from counts of all examples.
    level = F.floor(F.col("score") * 100).alias("level")
    counts = score(rewritten).union(scored.where("other")).groupBy("kind_at", level).agg(F.count(F.lit(1)).alias("n"), F.sum("confirmed").alias("right")).collect()
    limits = {}
    for kind in range(len(KINDS)):
        n = right = 0.0
        for row in sorted((r for r in counts if r["kind_at"] == kind), key=lambda r: -r["level"]):
            n, right = n + row["n"], right + row["right"]
            if right >= precision * n:
                limits[kind] = row["level"] / 100
    if not limits:
        return None
    above = reduce(lambda rest, k: rest | ((F.col("kind_at") == k) & (F.col("score") >= limits[k])), limits, F.lit(False))
    return scored.where(above & ~F.col("taken")).select("doc_id", "text_hash", "span", "score")


def find_private_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", precision: float = 0.95,
                      max_candidates: int = 20_000) -> DataFrame:
    """For each row ``doc_id``, ``base`` (spans of the ``FIXED`` formats) and ``spans`` (those and the added
    ones), arrays of start, kind_at (place in ``KINDS``) and end, sorted."""
    whole = F.coalesce(F.col(text), F.lit(""))
    spans = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), whole.alias("whole"),
                        fixed_formats(whole).alias("base"), _candidates(whole).alias("loose"), _named_secrets(whole).alias("secrets"))
    sure = spans.withColumn("sure", F.concat("base", "secrets")).drop("secrets")
    found = stored(sure.withColumn("shown", _shown(F.col("whole"), F.col("sure"))).drop("whole"), "pii-spans")
    added = _chosen(found, precision, max_candidates)
    if added is None:
        return found.select("doc_id", "base", F.col("base").alias("spans"))
    own = added.distinct().groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("score", "span")).alias("more"))
    best = F.filter("more", lambda m: ~F.exists("more", lambda o: _overlap(o["span"], m["span"]) & (o > m)))
    same = F.col("f.text_hash").eqNullSafe(F.col("o.text_hash")) & F.col("f.doc_id").eqNullSafe(F.col("o.doc_id"))
    more = F.coalesce(F.transform(best, lambda m: m["span"].cast("struct<start: int, kind_at: int, end: int>")), F.array().cast(found.schema["base"].dataType))
    return found.alias("f").join(own.alias("o"), same, "left").select("f.doc_id", "base", F.array_sort(F.concat("base", more)).alias("spans"))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind_at"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
