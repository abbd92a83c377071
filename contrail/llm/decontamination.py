"""Finding benchmark items in a corpus, also when their numbers or names were changed.

Texts are brought to templates: numbers, the units behind them and names become
typed placeholders, and case and punctuation go.  Whether the first word of a
sentence is a name can't be told, so each text has two templates, one that takes
it literally and one that takes it for a name.  Every window of template
words is hashed and joined with the windows of the benchmark's templates.
Windows that touch and keep the item's order form a run.  A run is a leak if it
is long enough and its slots are consistent: values in the document repeat just
where those of the item repeat.  Where values differ, the run must also share
enough different words with the item, or any table of numbers and any list of
names would resemble items of that kind.

Documents and items without text hold no words and never match.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What stands for a number, a unit and a name; the last two are letters of languages with clicks, which texts hardly use.
NUMBER, UNIT, NAME = "0", "ǂ", "ǀ"
_NUMBERS = r"[0-9]+(?:[.,:/][0-9]+)*"
#: Units that may follow a number.
_UNITS = (
    r"(?i)0 ?(?:km|cm|mm|m|kg|mg|g|lb|oz|l|ml|h|min|s|ms|mph|kW|W|V|Hz|kB|MB|GB|euros|dollars|cents|miles|feet|inches|"
    r"hours|minutes|seconds|days|weeks|months|years)(?![\p{L}\p{N}])"
)
#: A capitalised word behind a lower-case one; the look back comes second, as capitals are rare.
_NAMES = r"[A-ZÀ-Þ](?<=[a-zß-ÿ],? .)[a-zß-ÿ]+"
#: The same, or one that begins a sentence and doesn't ask a question.
_NAMES_AND_STARTS = (
    r"[A-ZÀ-Þ](?:(?<=[a-zß-ÿ],? .)|(?<![\p{L}\p{N}],? ?.)(?!(?<=W)(?:hat|ho|hose|hom|hich|here|hen|hy)\b|(?<=H)ow\b))[a-zß-ÿ]+"
)
#: What counts as a name in each template.
_TEMPLATES = (_NAMES, _NAMES_AND_STARTS)


@dataclass(frozen=True)
class LeakParams:
    """``window`` is the number of words in a hashed window.  A run is a leak from ``min_words`` words on, or if it
    holds a whole shorter item.  Items under ``shortest_item`` words count only if they are a document's whole text, as
    chance repeats them.  ``min_common`` is the number of different words, placeholders aside, that a reworded run shares
    with its item.  ``broadcast_windows`` bounds the benchmark windows sent to the executors at once; more go in several passes."""

    window: int = 8
    min_words: int = 13
    shortest_item: int = 4
    min_common: int = 5
    broadcast_windows: int = 1_000_000


def template_words(text: Column, names: str = _NAMES) -> Column:
    """The words of a text's template; there may be an empty one at either end."""
    # Names go first: what stands before them tells them, and that must be the text's own words.
    numbers = F.regexp_replace(F.regexp_replace(text, names, NAME), _NUMBERS, NUMBER)
    return F.split(F.lower(F.regexp_replace(numbers, _UNITS, f"{NUMBER} {UNIT}")), r"[^\p{L}\p{N}]+")


def _templates(rows: DataFrame, key: str) -> DataFrame:
    """One row per text and template: its number and its words."""
    return rows.select(key, "text", F.posexplode(F.array(*[template_words(F.col("text"), names) for names in _TEMPLATES])).alias("template", "words"))


def _slots(length: int) -> Column:
    """The numbers and names that stand in the placeholders of ``length`` words from ``at``."""
    def placeholders(part: Column) -> Column:
        joined = F.array_join(part, " ")
        return F.char_length(joined) - F.char_length(F.translate(joined, NUMBER + NAME, ""))

    # A text's own NAME characters count as placeholders, so they are values too.
    plain, starts = (F.regexp_extract_all("text", F.lit(f"{_NUMBERS}|{names}|{NAME}"), F.lit(0)) for names in _TEMPLATES)
    before, inside = F.slice("words", F.lit(1), F.col("at")), F.slice("words", F.col("at") + 1, F.lit(length))
    return F.slice(F.when(F.col("template") == 0, plain).otherwise(starts), placeholders(before) + 1, placeholders(inside))


def _windows(rows: DataFrame, length: int) -> DataFrame:
    """One row per window of ``length`` words: its place ``at`` and its ``hash``, which differs between templates."""
    at = F.explode(F.sequence(F.lit(0), F.size("words") - length)).alias("at")
    return rows.where(F.size("words") >= length).select("*", at).withColumn("hash", F.xxhash64("template", *[F.get("words", F.col("at") + k) for k in range(length)]))


def find_leaks(documents: DataFrame, benchmark: DataFrame, params: LeakParams = LeakParams()) -> DataFrame:
    """The benchmark items that each document holds: doc_id, item_id, n_words (of the longest run) and
    reworded (whether numbers or names differ from the item's)."""
    items = _templates(benchmark, "item_id").withColumn("words", F.array_remove("words", "")).where(F.size("words") > 0)
    texts = _templates(documents.where("text IS NOT NULL"), "doc_id")
    sizes = items.groupBy(F.least(F.size("words"), F.lit(params.window)).alias("length")).agg(F.sum(F.size("words")).alias("windows")).collect()
    placeholders = F.array(F.lit(NUMBER), F.lit(UNIT), F.lit(NAME))
    matches = []
    for length, count in sorted(map(tuple, sizes)):
        own = items.where(F.least(F.size("words"), F.lit(params.window)) == length)
        own = _windows(own, length).select(
            F.col("hash").alias("item_hash"), "item_id", F.col("at").alias("item_at"), F.size("words").alias("item_words"),
            _slots(length).alias("item_slots"), F.array_except(F.slice("words", F.col("at") + 1, F.lit(length)), placeholders).alias("common"),
        ).distinct()
        searched = texts if length >= params.shortest_item else texts.where(F.size(F.array_remove("words", "")) == length)
        passes = -(-count // params.broadcast_windows)
        for number in range(passes):
            part = F.broadcast(own.where(F.pmod("item_hash", F.lit(passes)) == number))
            found = _windows(searched, length).join(part, F.col("hash") == F.col("item_hash"))
            matches.append(found.select(
                "doc_id", "item_id", "template", (F.col("at") - F.col("item_at")).alias("shift"), "item_at", "item_words", F.lit(length).alias("length"), "common",
                F.arrays_zip("item_slots", _slots(length).alias("slots")).alias("slots"),
            ))
    if not matches:
        return documents.where("false").select("doc_id", F.lit(None).cast(benchmark.schema["item_id"].dataType).alias("item_id"), F.lit(0).alias("n_words"), F.lit(False).alias("reworded"))
    # Windows of one run follow each other word by word, so their places less their ranks are equal.
    aligned = ["doc_id", "item_id", "template", "shift", "item_words", "length"]
    run = F.col("item_at") - F.dense_rank().over(Window.partitionBy(*aligned).orderBy("item_at"))
    runs = reduce(DataFrame.unionByName, matches).withColumn("run", run).groupBy(*aligned, "run").agg(
        F.size(F.collect_set("item_at")).alias("windows"), F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"),
        F.size(F.array_distinct(F.flatten(F.collect_set("common")))).alias("common"),
    )

    def distinct(field: str) -> Column:
        return F.size(F.array_distinct(F.transform("slots", lambda s: s[field])))

    consistent = (distinct("item_slots") == F.size("slots")) & (distinct("slots") == F.size("slots"))
    n_words = F.col("windows") + F.col("length") - 1
    reworded = F.exists("slots", lambda s: s["item_slots"] != s["slots"])
    alike = ~reworded | (F.col("common") >= params.min_common)
    leaks = runs.where(consistent & alike & (n_words >= F.least(F.lit(params.min_words), F.col("item_words"))))
    return leaks.groupBy("doc_id", "item_id").agg(F.max(n_words).alias("n_words"), F.min(reworded).alias("reworded"))


def without_leaks(documents: DataFrame, benchmark: DataFrame, params: LeakParams = LeakParams()) -> DataFrame:
    """The rows of ``documents`` that hold no benchmark item, all columns as they were (rows without an id stay)."""
    leaked = find_leaks(documents, benchmark, params).select(F.col("doc_id").alias("leaked_id")).distinct()
    return documents.join(leaked, documents["doc_id"] == leaked["leaked_id"], "left_anti")
