"""Keep or drop documents by rules whose cutoffs carry a guarantee.

A cutoff that drops junk also drops some good documents. For each stratum (language) and rule, the
cutoffs are tried from loose to strict on documents labelled good. An exact binomial test decides
whether at most a share of `risk` of good documents is lost; the strictest cutoff before the first
failure is taken. Testing in a fixed order needs no correction within a rule, and the error level is
divided by the number of rules and strata. A stratum with too few labels to show a loss of at most
`risk` is held to the least share that its labels can show, up to `most_risk`. Languages with fewer
labels than that share one stratum.
Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.sources.scratch import Scratch

#: Text facts that one pass over a document gives. `w` has its words and `g` a hash for each window of
#: five words; windows found twice or more are sorted by hash to get their places, in text order.
WORDS = r"split(trim(BOTH ' \t\n\u000b\u000c\r' FROM text), '[ \\t-\\r]+')"
REPEATED_PLACES = """
    transform(array(array_sort(transform(g, (x, i) -> struct(x AS h, i AS i)))), s ->
        array_sort(transform(
            filter(s, (x, k) -> (k > 0 AND x.h = s[greatest(k - 1, 0)].h)
                             OR (k < size(s) - 1 AND x.h = s[least(k + 1, size(s) - 1)].h)),
            x -> x.i)))[0]
"""
COVERED_WORDS = f"""
    transform(array({REPEATED_PLACES}), p ->
        aggregate(transform(p, (x, k) -> if(k < size(p) - 1, least(5, p[least(k + 1, size(p) - 1)] - x), 5)),
                  0L, (total, n) -> total + n))[0]
"""
WORD_FACTS = f"""
    transform(array({WORDS}), w -> transform(array(
        if(size(w) < 5, cast(array() AS array<bigint>),
           transform(sequence(0, greatest(size(w) - 5, 0)), i -> xxhash64(w[i], w[i + 1], w[i + 2], w[i + 3], w[i + 4])))
    ), g -> struct(
        cast(if(w[0] = '', 0, size(w)) AS bigint) AS n_words,
        cast(char_length(array_join(w, '')) AS bigint) AS word_chars,
        if(size(array_distinct(g)) = size(g), 0L, {COVERED_WORDS}) AS n_repeat_words
    ))[0])[0]
"""
LINES = r"filter(split(text, '\n'), l -> l RLIKE '[^ \\t-\\r]')"

#: What each rule measures; a document fails it above the cutoff.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "shouting": "n_shouts / greatest(word_chars, 1)",
}
#: Cutoffs tried for each rule, loosest first.
CUTOFFS = [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.35, 0.3, 0.25, 0.2, 0.17, 0.14, 0.12, 0.1, 0.08, 0.06, 0.05, 0.04, 0.03]

#: The stratum of the languages with few labels; those of others are "=" and their language.
OTHERS = "others"

#: P(X <= k) for X ~ Binomial(n, r), summed in logarithms.
BINOMIAL_TAIL = """
    exp(aggregate(
        if(k = 0, cast(array() AS array<bigint>), sequence(1L, greatest(k, 1L))),
        struct(n * ln(1 - r) AS term, n * ln(1 - r) AS total),
        (a, i) -> transform(array(a.term + ln((n - i + 1) / i * r / (1 - r))), t ->
            struct(t AS term, greatest(a.total, t) + ln(1 + exp(-abs(a.total - t))) AS total))[0],
        a -> a.total))
"""


def text_facts(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules and the base test use; NULL counts as empty text."""
    text = docs.withColumn("text", F.coalesce("text", F.lit("")))
    facts = text.withColumn("facts", F.expr(WORD_FACTS)).withColumn("lines", F.expr(LINES))
    without = "char_length(text) - char_length(regexp_replace(text, '{}', ''))"
    return facts.selectExpr(
        *[f"`{c}`" for c in docs.columns if c != "text"],
        "facts.n_words",
        "facts.word_chars",
        f"cast({without.format('[#*$%&|<>]')} AS bigint) AS n_symbols",
        "cast(size(lines) - size(array_distinct(lines)) AS bigint) AS n_dup_lines",
        "facts.n_repeat_words",
        "cast(size(lines) AS bigint) AS n_lines",
        f"cast({without.format('[!A-Z]')} AS bigint) AS n_shouts",
    )


def certified_cutoffs(good: DataFrame, risk: float, most_risk: float, error: float) -> DataFrame:
    """(stratum, cutoffs): for each stratum a map from rule to cutoff, from facts of good documents.

    With probability 1 - `error`, no rule loses more than a share of `risk` of any stratum's good
    documents, or of up to `most_risk` where a stratum has too few labels for that.
    """
    above = [
        F.struct(F.lit(rule).alias("rule"), F.lit(cutoff).alias("cutoff"),
                 F.sum(F.expr(f"if({measure} > {cutoff}D, 1L, 0L)")).alias("k"))
        for rule, measure in RULES.items() for cutoff in CUTOFFS
    ]
    counts = good.groupBy("stratum").agg(F.count("*").alias("n"), F.array(*above).alias("tests"))
    strata = counts.agg(F.count("*").alias("strata"))
    tests = counts.crossJoin(F.broadcast(strata)).select("stratum", "strata", "n", F.explode("tests").alias("t"))
    tests = tests.select("stratum", "strata", "n", "t.rule", "t.cutoff", "t.k")
    level = F.lit(error / len(RULES)) / F.col("strata")
    # What n labels show when a cutoff loses none of them; the margin is for rounding.
    shown = 1 - F.pow(level * (1 - 1e-9), 1 / F.col("n"))
    tests = tests.withColumn("r", F.greatest(F.lit(risk), F.least(F.lit(most_risk), shown)))
    # Above the expected count the test cannot pass, so the sum stays short.
    passed = F.when(F.col("k") > F.col("n") * F.col("r"), False).otherwise(F.expr(BINOMIAL_TAIL) <= level)
    tests = tests.withColumn("passed", passed)
    failed = F.max(F.when(~F.col("passed"), F.col("cutoff")))
    chosen = tests.groupBy("stratum", "rule").agg(failed.alias("failed"), F.collect_list("cutoff").alias("all"))
    strictest = F.expr("array_min(filter(all, c -> failed IS NULL OR c > failed))")
    chosen = chosen.withColumn("cutoff", strictest).where("cutoff IS NOT NULL")
    return chosen.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))


def language_strata(good: DataFrame, most_risk: float, error: float) -> DataFrame:
    """(language, stratum): languages with too few good documents to certify a cutoff share a stratum."""
    counts = good.groupBy("language").agg(F.count("*").alias("n"))
    level = F.lit(error / len(RULES)) / F.col("languages")
    enough = F.col("n") * F.log(F.lit(1 - most_risk)) <= F.log(level)
    counts = counts.crossJoin(F.broadcast(counts.agg(F.count("*").alias("languages"))))
    return counts.select("language", F.when(enough, F.concat(F.lit("="), "language")).otherwise(OTHERS).alias("stratum"))


def judge_quality(
    docs: DataFrame, labels: DataFrame, risk: float = 0.005, most_risk: float = 0.02, error: float = 0.05
) -> DataFrame:
    """Facts of every document with `base_failed` and `kept`.

    A document fails the base test with fewer than ten words or with more than a fifth of its words in
    repeated windows. Others are kept unless they fail a rule of their stratum: their language, or all
    languages together that have too few good labels for a cutoff of their own. The guarantee of
    `certified_cutoffs` then holds for these languages as a whole. Documents without a language count as
    one more language. Labels other than 1 are not used. Where even the small languages together have too
    few, or a language has no good label at all, nothing can be guaranteed and only the base test counts.
    Repeated rows are judged alike, texts of any length as a whole, and an empty table gives an empty one.
    """
    scratch = Scratch(docs.sparkSession, "quality-rules")
    facts = text_facts(docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("stratum"), "text"))
    facts = scratch.keep(facts.withColumnRenamed("stratum", "language"), "facts")
    good = scratch.keep(facts.join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id"), "good")
    strata = scratch.keep(language_strata(good, most_risk, error), "strata")
    cutoffs = certified_cutoffs(good.join(strata, "language"), risk, most_risk, error)
    cutoffs = scratch.keep(cutoffs, "cutoffs")
    facts = facts.join(strata, "language", "left")
    failed = F.lit(False)
    for rule, measure in RULES.items():
        failed = failed | F.coalesce(F.expr(f"{measure} > cutoffs['{rule}']"), F.lit(False))
    base = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return facts.join(cutoffs, "stratum", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), (~base & ~failed).alias("kept"),
    )
