"""Personal data: exact formats, and further spans chosen by boosted trees.

Formats with a check of their own (e-mail and IP addresses, card and phone numbers)
always count.  Beside them, generous patterns propose numbers, keys and addresses; a
gradient-boosted classifier weighs their form and surroundings.  It learns from
proposals that a format check or a telling name confirms, sees neither of the two, and
selects spans above thresholds set on proposals held out of its training.  All work is done by
built-in expressions and Spark's own estimator.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, stored

# Formats in the order in which spans with the same start are listed.  Possessive
# quantifiers and look-behinds match the same spans as the plain forms, in linear time.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PROPOSALS = {
    "number": r"(?<![0-9A-Za-z])[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,30}+(?![0-9A-Za-z])",
    "key": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{16,}+",
    "address": r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{2,64}+\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9.-]{3,255}+",
}
NAMES_BEFORE = r"(?i)(?:token|secret|passw(?:or)?d|api.?key|phone|tel|mobile|card|account|e-?mail)\W{0,5}$"
FEATURES = ["length", "digits", "upper", "marks", "words", "variety", "assigned", "quoted", "opens_line"]
# The matches of a pattern in text, left to right, with their places in code points.
# Places are running sums of the lengths of matches and of the text between them; an
# array grows by copying, so they are summed in groups of 100 matches first.
SPANS = """
CASE WHEN text RLIKE r'{pattern}' THEN
  transform(
    transform(
      array(named_struct('m', regexp_extract_all(text, r'{pattern}', 0), 'a', split(text, r'{pattern}', -1))),
      r -> transform(sequence(0, (size(r.m) - 1) div 100), g ->
        transform(sequence(g * 100, least(size(r.m), g * 100 + 100) - 1), i -> named_struct(
          'm', r.m[i], 'gap', length(r.a[i]), 'before', right(r.a[i], 24), 'after', left(r.a[i + 1], 24))))),
    gs -> flatten(zip_with(
      gs,
      aggregate(
        transform(gs, g -> aggregate(g, 0, (n, p) -> n + p.gap + length(p.m))),
        named_struct('at', 0, 'out', cast(array() AS array<int>)),
        (d, n) -> named_struct('at', d.at + n, 'out', concat(d.out, array(d.at))),
        d -> d.out),
      (g, begin) -> aggregate(
        g,
        named_struct('at', begin, 'out', cast(array() AS array<{span}>)),
        (d, p) -> named_struct('at', d.at + p.gap + length(p.m), 'out', concat(d.out, array(named_struct(
          'start', d.at + p.gap, 'end', d.at + p.gap + length(p.m), 'span', p.m,
          'before', p.before, 'after', p.after)))),
        d -> d.out))))[0]
ELSE cast(array() AS array<{span}>) END"""
SPAN = "struct<start:int,end:int,span:string,before:string,after:string>"
# The checks that a match s of a format must pass.  A card number's is Luhn's: every second
# digit from the right doubled, digit sums added up, a multiple of ten.
CHECKS = {
    "email": "true",
    "ip": r"""forall(transform(split(s.span, '[.]'), p -> ltrim('0', p)),
                     p -> length(p) < 3 OR (length(p) = 3 AND p <= '255'))""",
    "card": """transform(array(regexp_replace(s.span, '[^0-9]', '')), d -> aggregate(
                 transform(sequence(1, length(d)), i -> int(substring(d, -i, 1)) * (2 - i % 2)),
                 0, (a, x) -> a + int(x div 10) + x % 10) % 10 = 0)[0]""",
    "phone": "length(regexp_replace(s.span, '[^0-9]', '')) BETWEEN 10 AND 15",
}


def spans(pattern: str) -> str:
    """SQL for the matches of a pattern in the column text, as an array of SPAN."""
    return SPANS.format(pattern=pattern, span=SPAN)


def digits_of(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def listed(found: Column) -> Column:
    """Spans (start, order, kind, end) as text: kind:start:end by start, then order."""
    return F.array_join(F.transform(F.array_sort(found), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def tagged(found: Column, kind: str, order: int) -> Column:
    return F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def form_features(s: Column) -> dict[str, Column]:
    """Form and surroundings of a span, without the names and checks that label it."""
    size = F.length(s["span"])
    return {
        "length": size,
        "digits": F.length(digits_of(s["span"])) / size,
        "upper": F.length(F.regexp_replace(s["span"], "[^A-Z]", "")) / size,
        "marks": F.length(F.regexp_replace(s["span"], "[A-Za-z0-9]", "")) / size,
        "words": F.size(F.split(s["span"], r"[^A-Za-z0-9]+")),
        "variety": F.size(F.array_distinct(F.split(F.lower(s["span"]), ""))) / size,
        "assigned": s["before"].rlike(r"[=:]\s*[\"']?$").cast("int"),
        "quoted": (s["before"].rlike("[\"']$") & s["after"].rlike("^[\"']")).cast("int"),
        "opens_line": s["before"].rlike(r"(?:^|\n)\s*$").cast("int"),
    }


def choose(proposals: DataFrame, max_rows: int = 10_000, precision: float = 0.95) -> DataFrame:
    """The proposals (kind, confirmed, features) that the classifier selects.

    It is fitted to proposals among ``max_rows`` at most.  A third of all proposals, held out,
    sets the threshold of each kind, however rare: the lowest score above which at least the share
    ``precision`` is confirmed.  A kind that no score separates, or a sample of one class, selects none.
    """
    key = F.xxhash64("doc_id", "start", "kind")
    sample = stored(proposals.orderBy(key).limit(max_rows), "proposal-sample")
    training = sample.filter(F.pmod(key, F.lit(3)) != 0)
    if training.select("confirmed").distinct().count() < 2:
        return proposals.limit(0)
    assembler = VectorAssembler(inputCols=["kind_number", *FEATURES], outputCol="features")
    model = GBTClassifier(labelCol="confirmed", maxIter=10, maxDepth=4, seed=7).fit(assembler.transform(training))

    def scored(rows: DataFrame) -> DataFrame:
        return (model.transform(assembler.transform(rows))
                .withColumn("score", F.round(vector_to_array("probability")[1], 2))
                .drop("features", "rawPrediction", "probability", "prediction"))

    limits: dict[str, float] = {}
    counts = scored(proposals.filter(F.pmod(key, F.lit(3)) == 0)).groupBy("kind", "score").agg(
        F.count(F.lit(1)).alias("n"), F.sum("confirmed").alias("good"))
    above: dict[str, tuple[int, int]] = {}
    for r in counts.orderBy(F.desc("score")).collect():  # at most 101 scores per kind
        n, good = above.get(r["kind"], (0, 0))
        above[r["kind"]] = n, good = n + r["n"], good + r["good"]
        if good >= precision * n:
            limits[r["kind"]] = r["score"]
    chosen = F.lit(False)
    for kind, limit in limits.items():
        chosen |= (F.col("kind") == kind) & (F.col("score") >= limit)
    return scored(proposals).filter(chosen)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every text (doc_id, text): doc_id, the number of spans of each
    format, base_sha256 of their list, and spans, the list with those that the
    classifier adds.  A null text is empty; repeated or null ids share added spans."""
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", text.alias("text")).select(
        "doc_id",
        *(F.expr(f"filter({spans(p)}, s -> {CHECKS[k]})").alias(k) for k, p in FORMATS.items()),
        *(F.expr(spans(p)).alias(k) for k, p in PROPOSALS.items()))
    slim = F.concat(*(tagged(F.col(k), k, i) for i, k in enumerate(FORMATS)))
    found = stored(found.select("doc_id", slim.alias("base"), *PROPOSALS), "personal-data")

    rows = None
    for number, kind in enumerate(PROPOSALS):
        part = found.filter(F.size(kind) > 0).select("doc_id", "base", F.explode(kind).alias("s")).select(
            "doc_id", F.lit(kind).alias("kind"), F.lit(number).alias("kind_number"), "s.start", "s.end",
            F.exists("base", lambda b: (b["start"] < F.col("s.end")) & (b["end"] > F.col("s.start"))).alias("in_base"),
            F.col("s.before").rlike(NAMES_BEFORE).alias("named"),
            *(f.alias(n) for n, f in form_features(F.col("s")).items()))
        rows = part if rows is None else rows.unionAll(part)
    rows = rows.withColumn("confirmed", (F.col("in_base") | F.col("named")).cast("int"))
    added = (choose(rows).filter(~F.col("in_base")).groupBy(F.col("doc_id").alias("_doc_id")).agg(F.collect_set(F.struct(
        "start", (F.col("kind_number") + len(FORMATS)).alias("order"), "kind", "end")).alias("added")))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    every = F.when(F.col("added").isNull(), F.col("base")).otherwise(F.concat("base", "added"))
    return found.select("doc_id", "base").join(added, F.col("doc_id").eqNullSafe(F.col("_doc_id")), "left").select(
        "doc_id", *map(count, FORMATS), F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"), listed(every).alias("spans"))


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(documents(spark, corpus_dir))
