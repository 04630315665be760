"""Quality rules for texts: a table of thresholds compiled into one Spark projection.

Each rule bounds one ratio: how long words are, how many symbols and doubled
marks there are for each word, which share of the words are common function
words, which share of the lines or word windows repeat. All ratios are built-in
column expressions over the words of the whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Common function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it for was on with as be by at this are from or an "
    "der die das und ist nicht mit sich den von zu ein eine auf für im dem des "
    "de la le les et est un une du que qui dans pour en sur pas par au "
    "el los las y una del se con para es su al lo como"
).split()

SPACES = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """A text passes if ``least <= ratio <= most``."""

    name: str
    ratio: str
    least: float = float("-inf")
    most: float = float("inf")


#: Texts that fail a base rule are too short or too repetitive to judge further.
BASE_RULES = (Rule("too_short", "n_words", least=50), Rule("repeated_windows", "repeated_word_share", most=0.5))

RULES = (
    Rule("word_length", "mean_word_chars", least=2.5, most=12),
    Rule("symbols", "symbols_per_word", most=0.1),
    Rule("doubled_marks", "doubled_marks_per_word", most=0.1),
    Rule("function_words", "function_word_share", least=0.05),
    Rule("repeated_lines", "repeated_line_share", most=0.5),
)


def _failed(rules: tuple[Rule, ...]) -> Column:
    """The names of the rules that the row's ratios break."""
    broken = [F.when((F.col(r.ratio) < r.least) | (F.col(r.ratio) > r.most), F.lit(r.name)) for r in rules]
    return F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")


def _repeated_windows(hashes: Column, ordered: Column, bits: Column) -> Column:
    """Sorted positions of the 3-word windows that occur more than once.

    ``ordered`` holds each window's hash with its position in the lowest
    ``bits`` bits, sorted, so that equal windows are neighbours. The position
    pushes out the hash's highest bits; the full hashes decide.
    """
    last = F.size(ordered) - 1
    places = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    alike = F.filter(places, lambda i: F.call_function("shiftright", F.get(ordered, i).bitwiseXOR(F.get(ordered, i - 1)), bits) == 0)
    position = lambda i: F.get(ordered, i).bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1).cast("int")
    pairs = F.filter(F.transform(alike, lambda i: F.array(position(i - 1), position(i))), lambda pair: F.get(hashes, pair[0]) == F.get(hashes, pair[1]))
    return F.sort_array(F.array_distinct(F.flatten(pairs)))


def assess(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES, base_rules: tuple[Rule, ...] = BASE_RULES, output: str = "quality") -> DataFrame:
    """Add a struct ``output`` with a text's counts, ratios, failed rules and verdict to every row.

    All other columns stay as they are; one that is named like ``output`` is
    replaced. A null text counts as an empty one. A text without words has
    ratios of 0 and fails for its length. ``failed`` names the broken rules,
    and ``kept`` says that there are none.
    """
    words, ordered, hashes, bits = (F.col(c) for c in ("words", "ordered", "hashes", "bits"))
    per_word = lambda count: count / F.greatest(F.col("n_words"), F.lit(1))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    zero = F.lit(0).cast("long")
    return (
        docs.drop(output)
        .select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
        .withColumn("words", F.array_remove(F.split("text", SPACES), ""))
        .withColumn("lines", lines)
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("hashes", F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2))))
        .withColumn("hashes", F.slice("hashes", 1, F.greatest(F.size("hashes") - 2, F.lit(0))))
        .withColumn("bits", F.length(F.bin("n_words")))
        .withColumn("ordered", F.sort_array(F.transform(hashes, lambda h, i: F.call_function("shiftleft", h, bits).bitwiseOR(i.cast("long")))))
        .withColumn("repeated", _repeated_windows(hashes, ordered, bits))
        # Each repeated window covers three words, less those that the window before it covers as well.
        .withColumn("n_repeat_words", F.aggregate(F.transform("repeated", lambda at, i: F.least(F.lit(3), F.coalesce(at - F.get("repeated", i - 1), F.lit(3))).cast("long")), zero, lambda a, b: a + b))
        .withColumn("word_chars", F.length(F.array_join("words", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count("text", F.lit(SYMBOL)).cast("long"))
        .withColumn("n_lines", F.size("lines").cast("long"))
        .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
        .withColumn("n_function_words", F.size(F.filter("words", lambda word: word.isin(*STOP_WORDS, *map(str.capitalize, STOP_WORDS)))).cast("long"))
        .withColumn("mean_word_chars", F.when(F.col("n_words") > 0, per_word(F.col("word_chars"))).otherwise(0.0))
        .withColumn("symbols_per_word", per_word(F.col("n_symbols")))
        .withColumn("doubled_marks_per_word", per_word(F.regexp_count("text", F.lit("[!?]{2,}"))))
        .withColumn("function_word_share", per_word(F.col("n_function_words")))
        .withColumn("repeated_line_share", F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)))
        .withColumn("repeated_word_share", per_word(F.col("n_repeat_words")))
        .withColumn("base_failed", F.size(_failed(base_rules)) > 0)
        .withColumn("failed", F.concat(_failed(base_rules), _failed(rules)))
        .withColumn("kept", F.size("failed") == 0)
        .select("row.*", F.struct("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *dict.fromkeys(r.ratio for r in rules if r.ratio != "n_words"), "base_failed", "failed", "kept").alias(output))
    )


def good_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows whose text passes all rules, with their columns unchanged."""
    judged = assess(docs.select(F.struct("*").alias("document"), F.col(text).alias("text")))
    # Spark moves a filter below the columns that it reads by copying their expressions, which would multiply the
    # ratios beyond measure; it leaves the filter in place if that also reads a number given to the row.
    numbered = judged.withColumn("number", F.monotonically_increasing_id())
    return numbered.where(F.col("quality.kept") & (F.col("number") >= 0)).select("document.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, verdict and failed rules of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed"]
    return assess(docs).select("doc_id", *(f"quality.{c}" for c in counts))
