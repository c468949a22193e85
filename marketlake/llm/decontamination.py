"""Find benchmark questions in documents, also with other numbers, names or units.

Texts become templates: every number, capitalised word and unit turns into a placeholder of its
type. Windows of template words are joined by hash. So are windows of the lower-cased words, which
find copies in other letter case and of questions that are short or hold little but numbers and
names. Matches of one
document and one question at one distance form an alignment, which extends as far as the template
words agree; there, each value of the question must stand for one value
of the document throughout, as it does in a copy and in a re-parameterised question.

The whole path is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.staging import ROW_KEY, RunFolder, early_filter, read_table, with_row_key

WINDOW = 8
#: Words besides placeholders that a window must have.
LITERALS = 5
#: Aligned words that make a leak (or the whole question, if shorter).
SHARED_WORDS = 13
#: Words that a question must have; fewer are found in any text.
SHORTEST = 4
#: Share of aligned placeholders that must agree with one substitution.
CONSISTENT = 0.8

UNITS = (
    "mm cm km kg mg ml mph kmh percent meter meters metre metres mile miles inch inches foot feet yard yards gram grams "
    "kilogram kilograms pound pounds ounce ounces liter liters litre litres gallon gallons second seconds minute minutes "
    "hour hours day days week weeks month months year years dollar dollars euro euros cent cents degrees"
).split()


def words(text: Column) -> Column:
    """A text's words and numbers in order."""
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+(?:[.,]\p{N}+)*"), F.lit(0))


def template(tokens: Column) -> Column:
    """Words with numbers, names and units replaced by placeholders."""
    first = lambda t: F.substring(t, 1, 1)
    return F.transform(
        tokens,
        lambda t: F.when(first(t).between("0", "9"), "#")
        .when(F.lower(first(t)) != first(t), "@")
        .when(t.isin(UNITS), "%")
        .otherwise(t),
    )


def _windows(tokens: str, width: int = WINDOW) -> Column:
    """Hash of each window of the array column ``tokens``, in order; empty if it is shorter."""
    starts = F.sequence(F.lit(1), F.size(tokens) - (width - 1))
    return F.when(F.size(tokens) >= width, F.transform(starts, lambda k: F.xxhash64(F.slice(tokens, k, F.lit(width))))).otherwise(
        F.array().cast("array<bigint>")
    )


def _literals(window: Column) -> Column:
    """How many words of a template window are no placeholders."""
    return F.size(F.filter(window, lambda t: ~t.isin("#", "@", "%")))


def _caseless_windows(plain: str, masked: str) -> Column:
    """Hash of each window of lower-cased words, in order; empty if there are fewer.

    ``masked`` is the template of ``plain``. It is hashed where a window has enough other words, so that
    numbers and units may differ there, and the words themselves elsewhere.
    """
    starts = F.sequence(F.lit(1), F.size(plain) - (WINDOW - 1))
    window = lambda tokens, k: F.slice(tokens, k, F.lit(WINDOW))
    hashed = lambda k: F.xxhash64(F.when(_literals(window(masked, k)) >= LITERALS, window(masked, k)).otherwise(window(plain, k)))
    return F.when(F.size(plain) >= WINDOW, F.transform(starts, hashed)).otherwise(F.array().cast("array<bigint>"))


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """``doc_id, item_id, shared_words, consistent`` and the row key, per leaked question.

    ``shared_words`` counts the document's words in the alignment; ``consistent`` is the share of
    placeholders that agree with one substitution. Documents without a leak have no row, so
    have NULL and empty texts. A question of fewer than eight words leaks where all its words stand
    in a row; one of fewer than four is never searched, as common words would match any document. With other values, a question is found by windows that hold more than placeholders.
    Repeated documents give one row together.
    """
    folder = RunFolder(docs.sparkSession, "decontamination")
    items = folder.write(
        benchmark.select(F.col(item_col).alias("item_id"), words(F.col("text")).alias("item_words"))
        .where(F.size("item_words") >= SHORTEST)
        .select("*", template(F.col("item_words")).alias("item_template"), F.transform("item_words", F.lower).alias("item_plain"))
        .select("*", template(F.col("item_plain")).alias("item_masked")),
        "items",
    )
    short = sorted(row[0] for row in items.select(F.size("item_words")).where(F.size("item_words") < WINDOW).distinct().collect())
    asked = items.select("item_id", "item_template", F.posexplode(_windows("item_template")).alias("item_at", "window"))
    asked = asked.where(_literals(F.slice("item_template", F.col("item_at") + 1, F.lit(WINDOW))) >= LITERALS).drop("item_template")
    whole = F.when(F.size("item_words") < WINDOW, F.array(F.xxhash64("item_plain"))).otherwise(_caseless_windows("item_plain", "item_masked"))
    caseless = items.select("item_id", F.posexplode(whole).alias("item_at", "window"))
    asked = folder.write(asked.unionByName(caseless).distinct().select("item_id", "item_at", "window"), "windows")
    keyed = with_row_key(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), "doc_id", "text")
    cut = keyed.select(*ROW_KEY, words(F.col("text")).alias("words")).select(
        *ROW_KEY, template(F.col("words")).alias("template"), F.transform("words", F.lower).alias("plain")
    )
    cut = cut.select("*", template(F.col("plain")).alias("masked"))
    kinds = F.array(_windows("template"), _caseless_windows("plain", "masked"), *(_windows("plain", width) for width in short))
    seen = cut.select(*ROW_KEY, F.explode(kinds).alias("windows")).select(*ROW_KEY, F.posexplode("windows").alias("doc_at", "window"))
    shift = (F.col("doc_at") - F.col("item_at")).alias("shift")
    with early_filter(docs.sparkSession):
        alignments = folder.write(
            seen.join(asked.where("item_at >= 0"), "window")
            .groupBy(*ROW_KEY, "item_id", shift)
            .agg(F.collect_set("item_at").alias("starts")),  # at most one per word of the question
            "alignments",
        )
        leaking = alignments.select(*ROW_KEY).distinct().withColumn("found", F.lit(1))
        leaking = folder.write(leaking, "leaking")
        texts = folder.write(
            keyed.join(leaking.where("found > 0"), ROW_KEY).dropDuplicates(ROW_KEY).select("doc_id", *ROW_KEY, words(F.col("text")).alias("doc_words")),
            "texts",
        )
    positions = F.sequence(F.lit(0), F.size("item_words") - 1)
    aligned = (
        alignments.join(texts, ROW_KEY)
        .join(items, "item_id")
        .withColumn("found_words", F.transform(positions, lambda p: F.get("doc_words", p + F.col("shift"))))
        .drop("doc_words")
        .withColumns({"found_template": template(F.col("found_words")), "found_plain": F.transform("found_words", F.lower)})
        .withColumn("found_masked", template(F.col("found_plain")))
    )
    same = lambda kind, p: F.get(f"item_{kind}", p).eqNullSafe(F.get(f"found_{kind}", p))
    equal = lambda p: same("template", p) | same("masked", p)
    breaks = F.concat(F.array(F.lit(-1)), F.filter(positions, lambda p: ~equal(p)), F.array(F.size("item_words")))
    # Between two breaks all words agree; such a stretch counts if a matched window starts in it.
    stretches = F.transform(
        F.sequence(F.lit(1), F.size("breaks") - 1), lambda k: F.struct(F.get("breaks", k - 1).alias("after"), F.get("breaks", k).alias("before"))
    )
    matched = F.filter(stretches, lambda r: F.exists("starts", lambda s: (s > r["after"]) & (s < r["before"])))
    places = F.flatten(F.transform(matched, lambda r: F.sequence(r["after"] + 1, r["before"] - 1)))
    aligned = aligned.withColumn("breaks", breaks).withColumn("places", places)
    slots = F.filter("places", lambda p: F.get("item_template", p).isin("#", "@", "%"))
    pairs = F.transform(slots, lambda p: F.struct(F.get("item_plain", p).alias("old"), F.get("found_plain", p).alias("new")))
    # A slot agrees if no slot with the same old value has another new value.
    agreeing = F.filter("pairs", lambda a: ~F.exists("pairs", lambda b: (b["old"] == a["old"]) & (b["new"] != a["new"])))
    judged = aligned.withColumn("pairs", pairs).select(
        "doc_id", "item_id", *ROW_KEY,
        F.size("places").alias("shared_words"),
        F.least(F.size("item_words"), F.lit(SHARED_WORDS)).alias("needed"),
        F.when(F.size("pairs") == 0, 1.0).otherwise(F.size(agreeing) / F.size("pairs")).alias("consistent"),
    )
    best = F.max(F.struct("shared_words", "consistent"))
    return (
        judged.where((F.col("shared_words") >= F.col("needed")) & (F.col("consistent") >= CONSISTENT))
        .groupBy("doc_id", "item_id", *ROW_KEY)
        .agg(best.alias("best"))
        .select(F.col("doc_id").alias(id_col), F.col("item_id").alias(item_col), "best.*", *ROW_KEY)
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that hold a benchmark question, columns unchanged."""
    leaks = benchmark_leaks(docs, benchmark, id_col, text_col).select(*ROW_KEY).distinct()
    return with_row_key(docs, id_col, text_col).join(leaks, ROW_KEY, "left_anti").drop(*ROW_KEY)


def leaked_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Questions of ``benchmark`` found in ``documents``."""
    return benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).drop(*ROW_KEY)
