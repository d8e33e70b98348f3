"""Personal data in texts: certain formats by rule, further candidates by gradient-boosted trees.

Generators with high recall propose spans that may overlap.  Boosted trees judge
each by its format and context.  They learn from the corpus itself: candidates
that the strict rules confirm against those that a checksum, a range or a digit
count refutes.  Both also count in looser writing, in the place where they stand,
so that the marks the strict rules go by do not decide.  A candidate is taken when
its score reaches the threshold at which the trees are right almost always.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.llm.columns import read_table
from roster_analytics.session import ensure_checkpoint_dir

#: Parts of an IPv4 address, at most 255 each.
OCTETS = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
#: Strict format of each kind and the condition on a match ``x``, in the order of output.  Repetition is
#: possessive and runs start at their first character, so long runs cost linear time.
RULES = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "true"),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", f"x.value rlike r'{OCTETS}'"),
    "card": (r"[0-9](?:[\x20-]?+[0-9])++", "if(x.digits between 13 and 19, luhn_check(regexp_replace(x.value, '[^0-9]', '')), false)"),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", "x.digits between 9 and 15"),
}
#: Loose format of each kind, and when a match is certainly no such thing.
GENERATORS = {
    "email": (r"(?<![\w.%+-])[\w.%+-]{1,64}+ ?(?:@|\(at\)|\[at\]) ?[\w-]{1,64}+(?: ?(?:\.|\(dot\)|\[dot\]) ?[\w-]{1,64}+){0,8}+",
              r"not x.value rlike r'(\.|dot[)\]]) ?[A-Za-z]{2,}$'"),
    "ip": (r"(?<![0-9])[0-9]{1,9}+(?:[.:][0-9]{1,9}+){3,7}+", "exists(regexp_extract_all(x.value, '[0-9]+', 0), n -> int(n) > 255)"),
    "card": (r"(?<![0-9])[0-9](?:[ ./-]?+[0-9]){12,18}+(?![0-9])", "not luhn_check(regexp_replace(x.value, '[^0-9]', ''))"),
    "phone": (r"(?<![0-9])[+(]{0,2}+[0-9](?:[ ().-]{0,2}+[0-9]){5,18}+(?![0-9])", "x.digits not between 9 and 15"),
}
#: Numbers inside longer words are parts of a code.
INSIDE_WORD = r"x.kind <> 'email' and (before rlike r'\p{L}$' or after rlike r'^\p{L}')"
#: Looser writings of a candidate that the strict rules confirm, and of one that is refuted: a number of no
#: such kind is cut to the length of a phone number.
LOOSER = r"""case when x.kind = 'email' then array(replace(replace(x.value, '@', ' (at) '), '.', ' (dot) '), replace(x.value, '@', '[at]'))
    when x.kind = 'ip' then array()
    when label = 0 then array(left(regexp_replace(x.value, '[^0-9]', ''), 11))
    when x.kind = 'card' then array(regexp_replace(regexp_replace(x.value, '[^0-9]', ''), '([0-9]{4})(?=[0-9])', '$1.'),
                                    regexp_replace(x.value, '[^0-9]', ''))
    else array(ltrim('+', x.value), translate(ltrim('+', x.value), ' -', '..')) end"""
#: Expressions on a candidate ``x`` and the text before and after it.
FEATURES = {
    "kind_number": "array_position(array('email', 'ip', 'card', 'phone'), x.kind)",
    "length": "length(x.value)",
    "digits": "x.digits",
    "dots": "length(x.value) - length(replace(x.value, '.', ''))",
    "spaces": "length(x.value) - length(replace(x.value, ' ', ''))",
    "hyphens": "length(x.value) - length(replace(x.value, '-', ''))",
    "brackets": "regexp_count(x.value, r'[()\\[\\]]')",
    "groups": "regexp_count(x.value, '[0-9]+')",
    "longest_group": "coalesce(array_max(transform(regexp_extract_all(x.value, '[0-9]+', 0), x -> length(x))), 0)",
    "first_digit": "coalesce(try_cast(regexp_extract(x.value, '[0-9]', 0) as int), -1)",
    "plus": "int(startswith(x.value, '+'))",
    "letter_before": r"int(before rlike r'[\p{L}_=/\"#]$')",
    "letter_after": r"int(after rlike r'^[\p{L}_=/\"%]')",
    "named": r"int(lower(before) rlike r'(phone|tel|call|fax|mobile|mail|contact|card|visa|credit|address|host|server|\bip)\W*\w*\W*$')",
}
#: Judged candidates that the trees are fitted on, at most, and characters of context on either side.  All others set the threshold.
TRAINING_CANDIDATES = 20_000
CONTEXT = 24
#: Share of accepted training candidates that the rules must confirm.
PRECISION = 0.98
#: What every e-mail address has in one form or another.
AT_SIGNS = r"@|\(at\)|\[at\]"
MATCH = "struct<kind:string,start:int,stop:int,value:string,digits:int>"


def matches(text: str, formats: dict[str, tuple[str, str]]) -> F.Column:
    """All matches of every kind, leftmost first and without overlaps within a kind, in code points (end exclusive)."""

    def of_kind(kind: str, pattern: str) -> str:
        # A text is cut at the matches; the lengths of the pieces add up to positions.
        return f"""if({text} rlike r'{AT_SIGNS if kind == 'email' else '[0-9]'}', aggregate(
            zip_with(split({text}, r'{pattern}', -1), regexp_extract_all({text}, r'{pattern}', 0), (gap, value) -> struct(gap, value)),
            cast(struct(0, array()) as struct<at:int,found:array<{MATCH}>>),
            (seen, next) -> if(next.value is null, seen, struct(
                seen.at + length(next.gap) + length(next.value) as at,
                array_append(seen.found, struct('{kind}' as kind, seen.at + length(next.gap) as start,
                    seen.at + length(next.gap) + length(next.value) as stop, next.value as value,
                    length(regexp_replace(next.value, '[^0-9]', '')) as digits)) as found)),
            seen -> seen.found), cast(array() as array<{MATCH}>))"""

    return F.expr(f"concat({', '.join(of_kind(kind, pattern) for kind, (pattern, _) in formats.items())})")


def holds(formats: dict[str, tuple[str, str]]) -> str:
    """SQL for the condition that goes with the kind of ``x``."""
    return "case x.kind " + " ".join(f"when '{kind}' then {test}" for kind, (_, test) in formats.items()) + " end"


def overlaps(spans: str) -> str:
    return f"exists({spans}, y -> y.start < x.stop and x.start < y.stop)"


@dataclass(frozen=True)
class CandidateModel:
    """The boosted trees and the score from which on a candidate is taken; without trees nothing is."""

    trees: GBTClassificationModel | None
    threshold: float

    def taken(self, candidates: DataFrame) -> DataFrame:
        if self.trees is None:
            return candidates.where("false")
        return scored(candidates, self.trees).where(F.col("score") >= self.threshold)


def scored(candidates: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(candidates)
    return trees.transform(vectors).withColumn("score", vector_to_array("probability")[1])


def candidates_of(texts: DataFrame) -> DataFrame:
    """A row per candidate that no certain span covers or that is certain itself, with its features.

    ``label`` is 1 where a strict rule confirms the candidate, 0 where its kind's
    check refutes it, else null.  Judged candidates have further rows for their looser writings.
    """
    versions = f"""concat(array(x), if(label is null, array(), transform({LOOSER},
        v -> struct(x.kind, x.start, x.stop, v as value, length(regexp_replace(v, '[^0-9]', '')) as digits))))"""
    return (texts.where(F.col("text").rlike(f"[0-9]|{AT_SIGNS}"))
            .select("key", "text", "certain", F.explode_outer(matches("text", GENERATORS)).alias("x")).where("x is not null")
            .withColumns({"before": F.expr(f"substring(text, greatest(x.start - {CONTEXT}, 0) + 1, least(x.start, {CONTEXT}))"),
                          "after": F.expr(f"substring(text, x.stop + 1, {CONTEXT})"),
                          "label": F.expr(f"""case when exists(certain, y -> y.kind = x.kind and y.start = x.start and y.stop = x.stop) then 1
                              when {overlaps('certain')} then -1 when {holds(GENERATORS)} or {INSIDE_WORD} then 0 end""")})
            .where("label is null or label >= 0").withColumn("x", F.explode(F.expr(versions)))
            .select("key", "label", "x.kind", "x.start", "x.stop", *[F.expr(e).cast("double").alias(name) for name, e in FEATURES.items()]))


def fit_candidates(candidates: DataFrame) -> CandidateModel:
    """Fit the trees on judged candidates and find the threshold that keeps :data:`PRECISION`.

    Half of them, by hash, can fit the trees and the other half sets the
    threshold.  If either half lacks one of the two labels, nothing is learned.
    """
    judged = (candidates.where("label is not null").withColumn("order", F.xxhash64("key", "start", "stop", "kind"))
              .withColumn("half", F.pmod("order", F.lit(2))))
    sample = judged.where("half = 0").orderBy("order", *FEATURES).limit(TRAINING_CANDIDATES).checkpoint()
    if sample.select("label").distinct().count() + judged.where("half = 1").select("label").distinct().count() < 4:
        return CandidateModel(None, 1.0)
    trees = GBTClassifier(featuresCol="features", labelCol="label", maxIter=8, maxDepth=4, seed=7).fit(
        VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(sample))
    by_score = (scored(judged.where("half = 1"), trees).groupBy(F.floor(F.col("score") * 100).alias("percent"))
                .agg(F.sum("label").alias("right"), F.count("*").alias("all")).orderBy(F.desc("percent")).collect())
    threshold, right, total = 1.01, 0, 0
    for row in by_score:
        right, total = right + row.right, total + row.all
        if right >= PRECISION * total:
            threshold = row.percent / 100
    return CandidateModel(trees, threshold)


def find_personal_data(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with ``certain`` and ``likely``: arrays of (kind, start, stop), by kind in the order of :data:`RULES`, then start.

    ``likely`` spans are those the trees add; they overlap no certain span.
    Positions count code points, ends are exclusive.  A null text has no spans.
    Repeated rows get equal spans.  Columns with those names are replaced.
    """
    spans = ("certain", "likely")
    return spans_of(df, text).select(*[F.col(f"row.`{c}`") for c in df.columns if c not in spans], *spans)


def spans_of(df: DataFrame, text: str) -> DataFrame:
    """Each row of ``df`` as one column (``row``), so that no name clashes, with its ``text``, ``certain`` and ``likely`` spans."""
    ensure_checkpoint_dir(df.sparkSession)
    keyed = df.select(F.struct(*[f"`{c}`" for c in df.columns]).alias("row"), F.col(f"`{text}`").alias("text"), F.xxhash64(f"`{text}`").alias("key"))
    certain = F.expr(f"transform(filter(found, x -> {holds(RULES)}), x -> struct(x.kind, x.start, x.stop))")
    strict = keyed.select("*", matches("coalesce(text, '')", RULES).alias("found")).withColumn("certain", certain).drop("found")
    candidates = candidates_of(strict.select("key", "text", "certain")).distinct().checkpoint()
    rank = "array_position(array('email', 'ip', 'card', 'phone'), kind)"
    likely = (fit_candidates(candidates).taken(candidates.where("label is null")).groupBy("key")
              .agg(F.sort_array(F.collect_set(F.expr(f"struct({rank} as rank, start, stop, kind)"))).alias("likely"))
              .selectExpr("key", "transform(likely, x -> struct(x.kind, x.start, x.stop)) likely"))
    none = "cast(array() as array<struct<kind:string,start:int,stop:int>>)"
    return strict.join(likely, "key", "left").withColumn("likely", F.expr(f"coalesce(likely, {none})")).drop("key")


def in_order(spans: str) -> str:
    """SQL for spans of several arrays by kind, then start."""
    return f"flatten(transform(array('email', 'ip', 'card', 'phone'), k -> array_sort(filter({spans}, x -> x.kind = k))))"


def redact(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with every span of personal data in ``text`` replaced by its kind in brackets, such as ``[EMAIL]``.

    Where spans of different kinds overlap, the one that starts first names the
    whole stretch.
    """
    found = spans_of(df, text).withColumn("spans", F.expr(
        "array_sort(transform(concat(certain, likely), x -> struct(x.start, -x.stop as back, x.stop, x.kind)))"))
    replaced = F.expr(f"""aggregate(spans, cast(struct(0, array()) as struct<at:int,parts:array<string>>),
        (done, x) -> if(x.start < done.at, struct(greatest(done.at, x.stop) as at, done.parts as parts), struct(x.stop as at,
            concat(done.parts, array(substring(text, done.at + 1, x.start - done.at), concat('[', upper(x.kind), ']'))) as parts)),
        done -> concat(array_join(done.parts, ''), substring(text, done.at + 1)))""")
    blanked = F.when(F.size("spans") > 0, replaced).otherwise(F.col("text"))
    return found.select(*[blanked.alias(c) if c == text else F.col(f"row.`{c}`") for c in df.columns])


def document_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and digests of the personal data in every document."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    joined = lambda spans: F.expr(f"array_join(transform({spans}, x -> concat_ws(':', x.kind, x.start, x.stop)), ',')")
    counts = [F.expr(f"bigint(size(filter(certain, x -> x.kind = '{kind}')))").alias(f"n_{kind}") for kind in RULES]
    return found.select("doc_id", *counts, F.sha2(joined("certain"), 256).alias("base_sha256"),
                        joined(in_order("concat(certain, likely)")).alias("spans"))
