"""Quality rules in a short-circuit cascade, in Spark SQL functions only.

Each rule rejects texts by a condition on the text. On a small sample the
cascade measures what a rule costs and how much it rejects. Rules that reject
most per second come first, and a text that one rejects is spared the rest.
The order changes the time only, never which texts are kept.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = r"[\x20\x09-\x0D]"

#: What rules may refer to, computed from the column ``text`` when needed.
STATISTICS = {
    "words": rf"filter(split(coalesce(text, ''), r'{_SPACE}+'), w -> w != '')",
    "n_words": "cast(size(words) as bigint)",
    "word_chars": "cast(length(array_join(words, '')) as bigint)",
    "n_symbols": "cast(regexp_count(coalesce(text, ''), '[#*$%&|<>]') as bigint)",
    "lines": rf"filter(split(coalesce(text, ''), '\n'), l -> l rlike r'[^\x20\x09-\x0D]')",
    "n_dup_lines": "cast(size(lines) - size(array_distinct(lines)) as bigint)",
    "n_shouts": "cast(regexp_count(coalesce(text, ''), '!!') as bigint)",
    # A three-word window is its hash, moved up to make room for its place. In
    # sorted order equal windows stand side by side. One-element arrays bind a
    # value to a name, so that it is computed once per text.
    "n_repeat_words": """transform(
        transform(
            array(struct(words as w, cast(ceil(log2(size(words) + 1)) as int) as bits)),
            t -> struct(t.bits as bits, sort_array(transform(
                if(size(t.w) < 3, array(), sequence(0, size(t.w) - 3)),
                i -> shiftleft(xxhash64(t.w[i], t.w[i + 1], t.w[i + 2]), t.bits) | i)) as sorted)),
        t -> aggregate(
            sort_array(transform(
                filter(t.sorted, (x, k) ->
                    shiftright(x, t.bits) <=> shiftright(get(t.sorted, k - 1), t.bits)
                    or shiftright(x, t.bits) <=> shiftright(get(t.sorted, k + 1), t.bits)),
                x -> x & (shiftleft(1L, t.bits) - 1))),
            named_struct('n', 0L, 'end', 0L),
            (a, p) -> named_struct('n', a.n + p + 3 - greatest(p, a.end), 'end', p + 3),
            a -> a.n))[0]""",
}

#: Texts that no corpus wants: too short, or mostly one passage over and over.
BASE_RULES = {"short": "n_words < 50", "repetitive": "100 * n_repeat_words > 50 * n_words"}

#: Further rules: layout debris, shouting and repeated lines.
TEXT_RULES = {
    "symbols": "100 * n_symbols > 25 * n_words",
    "shouting": "100 * n_shouts > 25 * n_words",
    "repeated_lines": "2 * n_dup_lines > size(lines)",
}


def with_statistics(docs: DataFrame, names: list[str]) -> DataFrame:
    """Add the named statistics of ``text`` and what they need."""
    needed = set(names)
    for name, rule in reversed(STATISTICS.items()):
        if name in needed:
            needed.update(x for x in STATISTICS if x != name and _refers_to(x, rule))
    for name, rule in STATISTICS.items():
        if name in needed:
            docs = docs.withColumn(name, F.expr(rule))
    return docs


def _refers_to(name: str, rule: str) -> bool:
    """Whether a rule refers to a statistic."""
    return name in "".join(c if c.isalnum() or c == "_" else " " for c in rule).split()


def order_rules(docs: DataFrame, rules: dict[str, str], sample_rows: int = 200) -> list[str]:
    """Names of the rules, those that reject most per second first.

    Each rule runs alone over the first ``sample_rows`` texts, several times to
    stand out from the time that any query takes. A sample without rows leaves
    the order as it is.
    """
    sample = docs.select("text").limit(sample_rows).withColumn("again", F.explode(F.sequence(F.lit(1), F.lit(4)))).cache()
    rows = sample.count()

    def run(condition: str) -> tuple[float, int]:
        names = [name for name in STATISTICS if _refers_to(name, condition)]
        began = time.perf_counter()
        hits = with_statistics(sample, names).agg(F.count_if(F.expr(condition))).first()[0]
        return time.perf_counter() - began, hits

    worth = {}
    if rows:
        idle = min(run("text is null")[0] for _ in range(2))
        for name, condition in rules.items():
            seconds, hits = run(condition)
            worth[name] = (hits + 1) / rows / max(seconds - idle, 1e-3)
    sample.unpersist()
    return sorted(rules, key=lambda name: -worth.get(name, 0))


def first_failed(rules: dict[str, str], order: list[str]) -> Column:
    """Name of the first rule that rejects a text, or null."""
    return F.coalesce(*(F.when(F.expr(rules[name]), name) for name in order), F.lit(None).cast("string"))


def assess(docs: DataFrame, rules: dict[str, str] = TEXT_RULES, sample_rows: int = 200) -> DataFrame:
    """Return a row per row of ``docs``: ``doc_id``, ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``failed`` (a rule that rejects the text, or null), ``base_failed`` and
    ``kept``. A null text has no words, so it fails as too short."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    every = BASE_RULES | rules
    used = [name for name in STATISTICS if any(_refers_to(name, rule) for rule in every.values())]
    order = order_rules(docs, every, sample_rows)
    found = with_statistics(docs.select("doc_id", "text"), [*counts, *used])
    return found.select(
        "doc_id", *counts, first_failed(every, order).alias("failed"), F.expr(" or ".join(BASE_RULES.values())).alias("base_failed")
    ).withColumn("kept", F.col("failed").isNull())


def keep_good(docs: DataFrame, rules: dict[str, str] = BASE_RULES | TEXT_RULES, sample_rows: int = 200) -> DataFrame:
    """Rows of ``docs`` that no rule rejects, with their own columns only.

    One filter per rule, in the measured order; each computes its statistics
    for the texts that are left."""
    kept = docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row"), "text")
    for name in order_rules(docs, rules, sample_rows):
        used = [x for x in STATISTICS if _refers_to(x, rules[name])]
        kept = with_statistics(kept, used).where(~F.expr(rules[name])).select("row", "text")
    return kept.select("row.*")
